SELECT * EXCLUDE (snapshot_date)
FROM feed_snapshots
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY source_id)
