-- Whether snapshots differ, by comparing their sorted rows instead of fingerprints.
WITH contents AS (
    SELECT source_id, snapshot_date, count(*) AS row_count, list_sort(list(content)) AS content
    FROM (
        SELECT source_id, snapshot_date,
               row(*COLUMNS(* EXCLUDE (source_id, snapshot_date))) AS content
        FROM feed_snapshots
    )
    GROUP BY source_id, snapshot_date
)
SELECT source_id, snapshot_date, row_count, lag(snapshot_date) OVER days AS previous_date,
       if(previous_date IS NULL, NULL, content IS DISTINCT FROM lag(content) OVER days) AS changed
FROM contents
WINDOW days AS (PARTITION BY source_id ORDER BY snapshot_date)
