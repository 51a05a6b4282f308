SELECT source_id, run_at, count(*) AS checks,
       count(*) FILTER (passed) AS checks_passed,
       count(*) FILTER (NOT passed AND severity = 'error') AS failed_errors,
       checks - checks_passed - failed_errors AS failed_warnings,
       checks >= 8 AS complete,
       failed_errors > 0 AND fail_on_error IS NOT FALSE AS blocked
FROM dq_history LEFT JOIN feed_sources USING (source_id)
GROUP BY source_id, run_at, fail_on_error
