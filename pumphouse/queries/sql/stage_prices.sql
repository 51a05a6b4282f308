-- uses: feed_cells
SELECT DISTINCT source_id, outlet_id, fuel_type, price_date, price_rm
FROM feed_cells
WHERE series_type = 'level'
  AND outlet_id IS NOT NULL AND price_date IS NOT NULL AND price_rm IS NOT NULL
