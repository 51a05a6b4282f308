-- uses: regional_prices
SELECT *, (price_rm - lag(price_rm) OVER series)::DOUBLE AS pump
FROM regional_prices
WINDOW series AS (PARTITION BY source_id, outlet_id, fuel_type ORDER BY price_date)
QUALIFY price_date - lag(price_date) OVER series = 7
