SELECT source_id, run_at, check_name, severity,
       CASE WHEN passed THEN 'pass' WHEN severity = 'warn' THEN 'warned' ELSE 'failed' END
           AS status,
       if(passed, 'pass', format('fail ({:,} rows)', failing_rows)) AS result,
       count(*) FILTER (passed) OVER run AS checks_passed,
       count(*) OVER run AS checks_total
FROM dq_history
WINDOW run AS (PARTITION BY source_id, run_at)
QUALIFY run_at = max(run_at) OVER (PARTITION BY source_id)
