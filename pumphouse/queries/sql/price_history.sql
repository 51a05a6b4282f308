-- uses: stage_prices
SELECT *, row_number() OVER (
    PARTITION BY source_id, outlet_id, fuel_type ORDER BY price_date, price_rm
) AS position
FROM stage_prices
