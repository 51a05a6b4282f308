-- uses: main_grade_prices
SELECT * EXCLUDE (last_date), row_number() OVER (
    PARTITION BY source_id, outlet_id, fuel_type ORDER BY price_date, price_rm
) AS position
FROM main_grade_prices
WHERE price_date >= last_date - INTERVAL 60 MONTH
