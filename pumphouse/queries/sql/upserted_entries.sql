-- The manifest after the held snapshots are profiled into it, without columns and fingerprints.
WITH profiles AS (
    SELECT source_id, snapshot_date, TIMESTAMPTZ '2025-10-09 03:00:00+00' AS fetched_at_utc,
           url AS origin, count(*) AS row_count, min(date) AS min_date, max(date) AS max_date
    FROM feed_snapshots LEFT JOIN feed_sources USING (source_id)
    GROUP BY source_id, snapshot_date, url
)
SELECT *, 'replaced' AS action FROM profiles SEMI JOIN manifest_log USING (source_id, snapshot_date)
UNION ALL
SELECT *, 'inserted' FROM profiles ANTI JOIN manifest_log USING (source_id, snapshot_date)
UNION ALL
SELECT * EXCLUDE (column_names, sha256), 'kept'
FROM manifest_log ANTI JOIN profiles USING (source_id, snapshot_date)
