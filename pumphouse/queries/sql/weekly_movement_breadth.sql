-- uses: weekly_price_fact
SELECT coalesce(region_code, 'unknown') AS region, fuel_type,
       time_bucket(INTERVAL 7 DAY, price_date, DATE '1970-01-01') AS week_start,
       count(*) FILTER (movement = 'increase') AS rises,
       count(*) FILTER (movement = 'decrease') AS falls,
       count(*) FILTER (movement = 'unchanged') AS holds,
       100 * (rises - falls) / (rises + falls + holds) AS net_pct
FROM weekly_price_fact LEFT JOIN outlets USING (outlet_id)
WHERE movement <> 'first_observation'
GROUP BY region, fuel_type, week_start
