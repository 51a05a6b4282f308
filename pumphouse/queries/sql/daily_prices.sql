-- uses: trusted_prices
-- The price in force on each day, with the date on which its series ends.
SELECT source_id, outlet_id, fuel_type, day, arg_max(price_rm, price_date) AS price_rm,
       day - max(price_date) AS age_days, max(series_end) AS series_end
FROM (
    SELECT *, price_date + unnest(range(22))::INTEGER AS day,
           max(price_date) OVER (PARTITION BY source_id, outlet_id, fuel_type) AS series_end
    FROM trusted_prices
)
WHERE day <= DATE '2025-10-09'
GROUP BY source_id, outlet_id, fuel_type, day
