-- uses: snapshot_prices, snapshot_days
SELECT source_id, outlet_id, fuel_type, price_date, price_rm
FROM snapshot_prices JOIN snapshot_days USING (source_id, snapshot_date)
WHERE next_date IS NULL
