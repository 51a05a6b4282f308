-- uses: stage_prices
WITH cells AS (
    SELECT source_id, outlet_id, fuel_type, price_date, max(price_rm)::DOUBLE AS price
    FROM (SELECT DISTINCT source_id, outlet_id, fuel_type FROM stage_prices)
    NATURAL JOIN (SELECT DISTINCT source_id, outlet_id, price_date FROM stage_prices)
    NATURAL LEFT JOIN stage_prices
    GROUP BY ALL
)
SELECT source_id, outlet_id, fuel_type,
       list(price_date::VARCHAR ORDER BY price_date) AS dates,
       list(price ORDER BY price_date) AS prices
FROM cells GROUP BY ALL
