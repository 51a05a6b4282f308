-- uses: feed_cells
SELECT source_id, outlet_id, fuel_type, price_date::VARCHAR AS date_text, cell AS value,
       if(isinf(cell), 'infinite', 'too_large') AS reason, count(*) AS copies
FROM feed_cells
WHERE series_type = 'level' AND outlet_id IS NOT NULL AND price_date IS NOT NULL
  AND NOT isnan(cell) AND price_rm IS NULL
GROUP BY ALL
