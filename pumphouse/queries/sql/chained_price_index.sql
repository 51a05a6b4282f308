-- uses: regional_prices
WITH weekly AS (
    SELECT source_id, outlet_id, fuel_type, region,
           time_bucket(INTERVAL 7 DAY, price_date, DATE '1970-01-01') AS week_start,
           arg_max(price_rm, price_date) AS price
    FROM regional_prices GROUP BY ALL
), links AS (
    SELECT region, fuel_type, week_start, count(before) AS matched_series,
           coalesce(exp(avg(ln(price / before))), 1) AS link
    FROM weekly NATURAL LEFT JOIN (
        SELECT source_id, outlet_id, fuel_type, week_start + 7 AS week_start, price AS before
        FROM weekly
    )
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY region, fuel_type ORDER BY week_start)
              AS price_index
FROM links
