-- uses: stage_prices
SELECT *, max(price_date) OVER (PARTITION BY source_id) AS last_date
FROM stage_prices
QUALIFY fuel_type IN ('ron95', 'ron97', 'diesel')
