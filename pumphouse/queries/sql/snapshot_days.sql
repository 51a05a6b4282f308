SELECT source_id, snapshot_date,
       lag(snapshot_date) OVER days AS previous_date, lead(snapshot_date) OVER days AS next_date
FROM (SELECT DISTINCT source_id, snapshot_date FROM feed_snapshots)
WINDOW days AS (PARTITION BY source_id ORDER BY snapshot_date)
