-- uses: regional_prices
WITH latest AS (
    SELECT DISTINCT ON (source_id, outlet_id, fuel_type) *
    FROM regional_prices ORDER BY price_date DESC
)
SELECT region, fuel_type,
       row_number() OVER (market ORDER BY price_rm, price_date DESC, source_id, outlet_id)
           AS price_rank,
       source_id, outlet_id, price_date, price_rm,
       sum((price_rm * 10000)::BIGINT) OVER market / count(*) OVER market / 10000 AS region_avg_rm
FROM latest WHERE DATE '2025-10-09' - price_date <= 21
WINDOW market AS (PARTITION BY region, fuel_type)
QUALIFY price_rank <= 10
