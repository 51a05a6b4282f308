-- uses: weekly_price_fact, source_limits
WITH verdicts AS (
    SELECT source_id, outlet_id, fuel_type, price_date, price_rm, change_rm, days_since_prev,
           count(*) OVER (PARTITION BY source_id, outlet_id, fuel_type, price_date) > 1
               AS unique_grain,
           price_rm NOT BETWEEN price_min_rm AND price_max_rm AS price_within_plausible_range,
           price_date > DATE '2025-10-09' AS chronological_integrity,
           abs(change_rm) > max_weekly_move_rm AS implausible_weekly_move,
           days_since_prev > 21 AS reporting_gaps
    FROM weekly_price_fact JOIN source_limits USING (source_id)
)
SELECT source_id, outlet_id, fuel_type, price_date, price_rm, check_name,
       if(check_name IN ('implausible_weekly_move', 'reporting_gaps'), 'warn', 'error') AS severity,
       change_rm, days_since_prev
FROM verdicts UNPIVOT (is_broken FOR check_name IN (
    unique_grain, price_within_plausible_range, chronological_integrity,
    implausible_weekly_move, reporting_gaps
))
WHERE is_broken
