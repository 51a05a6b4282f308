-- uses: trusted_prices
SELECT trusted_prices.*, coalesce(region_code, 'unknown') AS region
FROM trusted_prices LEFT JOIN outlets USING (outlet_id)
