-- uses: trusted_prices
WITH ends AS (
    SELECT *, CASE WHEN lead(price_date) OVER series IS NULL THEN 'end'
                   WHEN lead(price_date) OVER series - price_date > 21 THEN 'gap'
                   WHEN lead(price_rm) OVER series > price_rm THEN 'increase'
                   WHEN lead(price_rm) OVER series < price_rm THEN 'decrease' END AS ending
    FROM trusted_prices
    WINDOW series AS (PARTITION BY source_id, outlet_id, fuel_type ORDER BY price_date)
), numbered AS (
    SELECT *, count(ending) OVER (
        PARTITION BY source_id, outlet_id, fuel_type ORDER BY price_date DESC
    ) AS spell
    FROM ends
)
SELECT source_id, outlet_id, fuel_type, min(price_date) AS start_date, max(price_date) AS end_date,
       price_rm, count(*) AS observations, max(ending) AS ended_by
FROM numbered GROUP BY source_id, outlet_id, fuel_type, spell, price_rm
