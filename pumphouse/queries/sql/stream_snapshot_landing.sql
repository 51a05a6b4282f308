SELECT source_id, snapshot_date, count(*) AS row_count,
       min(date) AS min_date, max(date) AS max_date,
       snapshot_date = max(snapshot_date) OVER (PARTITION BY source_id) AS is_latest
FROM feed_snapshots GROUP BY source_id, snapshot_date
