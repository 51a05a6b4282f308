-- uses: daily_prices
SELECT source_id, outlet_id, fuel_type, day AS week_date, price_rm, age_days
FROM daily_prices WHERE dayname(day) = 'Thursday' AND day <= series_end
