-- uses: annual_price_stats
SELECT source_id, outlet_id, fuel_type, price_year, volatility_rm
FROM annual_price_stats WHERE weeks_observed > 1
