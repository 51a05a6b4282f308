-- uses: daily_prices
SELECT source_id, outlet_id, fuel_type, date_trunc('month', day)::DATE AS month_start,
       count(*) AS days_covered, arg_min(price_rm, day) AS open_rm,
       arg_max(price_rm, day) AS close_rm, min(price_rm) AS low_rm, max(price_rm) AS high_rm,
       sum((price_rm * 10000)::BIGINT) / (count(*) * 10000) AS avg_price_rm
FROM daily_prices GROUP BY ALL
