SELECT source_id, max(snapshot_date) AS snapshot_date
FROM feed_snapshots WHERE snapshot_date <= DATE '2025-09-20'
GROUP BY source_id
