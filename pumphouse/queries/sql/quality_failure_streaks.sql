WITH results AS (
    SELECT *, min(run_at) FILTER (passed) OVER (
        PARTITION BY source_id, check_name ORDER BY run_at DESC
    ) AS recovered_at
    FROM dq_history
)
SELECT source_id, check_name, min(run_at) AS first_failed_at, max(run_at) AS last_failed_at,
       count(*) AS failed_runs, max(failing_rows) AS peak_failing_rows, recovered_at
FROM results WHERE NOT passed
GROUP BY ALL
