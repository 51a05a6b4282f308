-- uses: stage_prices
SELECT source_id, fuel_type, upper(fuel_type) AS label, count(DISTINCT outlet_id) AS outlets,
       min(price_date) AS first_date, max(price_date) AS last_date
FROM stage_prices GROUP BY ALL
