-- uses: check_results, source_limits
SELECT source_id,
       count(*) FILTER (NOT passed AND severity = 'error') AS failed_errors,
       count(*) FILTER (NOT passed AND severity = 'warn') AS failed_warnings,
       failed_errors > 0 AND fail_on_error AS blocked
FROM check_results JOIN source_limits USING (source_id)
GROUP BY source_id, fail_on_error
