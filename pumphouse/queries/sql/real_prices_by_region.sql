-- uses: regional_prices
WITH monthly AS (
    SELECT region, fuel_type, date_trunc('month', price_date)::DATE AS month_start,
           count(*) AS observations,
           sum((price_rm * 10000)::BIGINT) / count(*) / 10000 AS avg_price_rm
    FROM regional_prices GROUP BY ALL
)
SELECT DISTINCT ON (region, fuel_type, month_start)
       monthly.*, cpi_month, cpi_index, 100 * avg_price_rm / cpi_index AS real_price_rm
FROM monthly
LEFT JOIN (SELECT * FROM region_cpi WHERE isfinite(cpi_index) AND cpi_index > 0)
    ON region_code = region AND cpi_month <= month_start
ORDER BY cpi_month DESC, released_on DESC
