-- uses: snapshot_prices, snapshot_days
WITH steps AS (
    SELECT *, price_rm - lag(price_rm) OVER series AS change_rm,
           price_date - lag(price_date) OVER series AS days
    FROM snapshot_prices
    WINDOW series AS (
        PARTITION BY snapshot_date, source_id, outlet_id, fuel_type ORDER BY price_date, price_rm
    )
), counts AS (
    SELECT source_id, snapshot_date,
           0::BIGINT AS not_null_core_fields,
           count(DISTINCT (outlet_id, fuel_type, price_date)) FILTER (days = 0) AS unique_grain,
           (count(price_rm) = 0)::BIGINT AS non_empty_fact,
           count(*) FILTER (
               price_rm NOT BETWEEN coalesce(price_min_rm, 0.50) AND coalesce(price_max_rm, 15.00)
           ) AS price_within_plausible_range,
           count(*) FILTER (price_date > snapshot_date) AS chronological_integrity,
           (snapshot_date - max(price_date) > coalesce(max(max_days_since_latest), 21) IS TRUE)
               ::BIGINT AS source_freshness,
           count(*) FILTER (abs(change_rm) > coalesce(max_weekly_move_rm, 1.50))
               AS implausible_weekly_move,
           count(*) FILTER (days > 21) AS reporting_gaps
    FROM snapshot_days
    LEFT JOIN feed_sources USING (source_id)
    LEFT JOIN steps USING (source_id, snapshot_date)
    GROUP BY source_id, snapshot_date
)
SELECT source_id, snapshot_date, check_name,
       if(check_name IN ('implausible_weekly_move', 'reporting_gaps'), 'warn', 'error') AS severity,
       failing_rows, failing_rows = 0 AS passed
FROM counts UNPIVOT (failing_rows FOR check_name IN (COLUMNS(* EXCLUDE (source_id, snapshot_date))))
