-- uses: price_summary
SELECT source_id, outlet_id, fuel_type, latest_price_rm, low_52w_rm, high_52w_rm, avg_52w_rm,
       width < 0.005 AS is_flat,
       if(is_flat, 0.5, (latest_price_rm - low_52w_rm) / width) AS latest_position,
       if(is_flat, 0.5, (avg_52w_rm::DECIMAL(10, 4) - low_52w_rm) / width) AS avg_position
FROM (SELECT *, high_52w_rm - low_52w_rm AS width FROM price_summary)
