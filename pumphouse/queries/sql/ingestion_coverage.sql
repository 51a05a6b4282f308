WITH entries AS (
    SELECT *, sha256 = lag(sha256) OVER (PARTITION BY source_id ORDER BY snapshot_date) AS same
    FROM manifest_log
), newest AS (
    SELECT *, count(*) OVER log AS total, count(*) FILTER (same) OVER log AS unchanged
    FROM entries
    WINDOW log AS (PARTITION BY source_id)
    QUALIFY snapshot_date = max(snapshot_date) OVER log
)
SELECT source_id, coalesce(total, 0) AS snapshots, coalesce(unchanged, 0) AS unchanged_snapshots,
       snapshot_date AS latest_snapshot_date, row_count, min_date, max_date,
       left(sha256, 16) AS fingerprint, starts_with(origin, 'fixture:') IS TRUE AS is_sample
FROM feed_sources LEFT JOIN newest USING (source_id)
