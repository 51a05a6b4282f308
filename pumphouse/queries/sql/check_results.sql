-- uses: weekly_price_fact, source_limits
-- Today's check results, without their freely worded descriptions.
WITH counts AS (
    SELECT source_id,
           count(recency_rank) - count(fuel_type || price_date || price_rm)
               AS not_null_core_fields,
           count(DISTINCT (outlet_id, fuel_type, price_date)) FILTER (days_since_prev = 0)
               AS unique_grain,
           (count(recency_rank) = 0)::BIGINT AS non_empty_fact,
           count(*) FILTER (price_rm NOT BETWEEN price_min_rm AND price_max_rm)
               AS price_within_plausible_range,
           count(*) FILTER (price_date > DATE '2025-10-09') AS chronological_integrity,
           coalesce(DATE '2025-10-09' - max(price_date) > max(max_days_since_latest), false)::BIGINT
               AS source_freshness,
           count(*) FILTER (abs(change_rm) > max_weekly_move_rm) AS implausible_weekly_move,
           count(*) FILTER (days_since_prev > 21) AS reporting_gaps
    FROM source_limits LEFT JOIN weekly_price_fact USING (source_id)
    GROUP BY source_id
)
SELECT source_id, TIMESTAMPTZ '2025-10-09 03:00:00+00' AS run_at, check_name,
       if(check_name IN ('implausible_weekly_move', 'reporting_gaps'), 'warn', 'error') AS severity,
       failing_rows, failing_rows = 0 AS passed
FROM counts UNPIVOT (failing_rows FOR check_name IN (COLUMNS(* EXCLUDE (source_id))))
