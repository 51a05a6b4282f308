-- uses: check_results, source_limits
WITH totals AS (
    SELECT check_name, severity,
           if(bool_and(passed), 'PASS', upper(severity)) AS status,
           count(*) FILTER (NOT passed) AS sources_failed,
           count(*) FILTER (NOT passed AND severity = 'error' AND fail_on_error) AS sources_blocked,
           sum(failing_rows)::BIGINT AS failing_rows,
           first(source_id ORDER BY failing_rows DESC, source_id) FILTER (NOT passed)
               AS worst_source_id
    FROM check_results JOIN source_limits USING (source_id)
    GROUP BY check_name, severity
)
SELECT row_number() OVER (
           ORDER BY list_position(['ERROR', 'WARN', 'PASS'], status), list_position([
               'not_null_core_fields', 'unique_grain', 'non_empty_fact',
               'price_within_plausible_range', 'chronological_integrity', 'source_freshness',
               'implausible_weekly_move', 'reporting_gaps'
           ], check_name)
       ) AS position, *
FROM totals
