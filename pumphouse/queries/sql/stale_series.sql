-- uses: stage_prices
WITH ends AS (
    SELECT DISTINCT ON (source_id, outlet_id, fuel_type)
           source_id, outlet_id, fuel_type, price_date AS last_date, price_rm AS last_price_rm,
           DATE '2025-10-09' - price_date AS age_days
    FROM stage_prices WHERE price_date <= DATE '2025-10-09'
    ORDER BY price_date DESC, price_rm DESC
)
SELECT *, CASE WHEN min(age_days) OVER (PARTITION BY source_id) > 21 THEN 'source'
               WHEN min(age_days) OVER (PARTITION BY source_id, outlet_id) > 21 THEN 'outlet'
               ELSE 'grade' END AS scope
FROM ends QUALIFY age_days > 21
