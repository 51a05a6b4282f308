WITH counted AS (
    SELECT DISTINCT ON (week_start, source_id, check_name) *,
           time_bucket(INTERVAL 7 DAY, make_timestamp(epoch_us(run_at))::DATE, DATE '1970-01-01')
               AS week_start
    FROM dq_history ORDER BY run_at DESC
)
SELECT week_start, check_name, count(*) AS sources, count(*) FILTER (NOT passed) AS sources_failed,
       sum(failing_rows)::BIGINT AS failing_rows,
       round((sources - sources_failed) * 1000 / sources) / 10 AS pass_pct
FROM counted GROUP BY week_start, check_name
