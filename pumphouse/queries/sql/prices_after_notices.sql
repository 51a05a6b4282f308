-- uses: stage_prices as feed_prices, winning_notices
SELECT * FROM feed_prices
ANTI JOIN winning_notices USING (source_id, outlet_id, fuel_type, price_date)
UNION ALL
SELECT source_id, outlet_id, fuel_type, price_date, price_rm
FROM winning_notices WHERE NOT withdrawn
