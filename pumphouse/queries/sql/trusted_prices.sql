-- uses: stage_prices
SELECT source_id, outlet_id, fuel_type, price_date, max(price_rm) AS price_rm
FROM stage_prices
WHERE price_rm BETWEEN 0.50 AND 15.00 AND price_date <= DATE '2025-10-09'
GROUP BY ALL
