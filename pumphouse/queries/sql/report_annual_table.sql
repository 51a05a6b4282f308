-- uses: annual_price_stats
SELECT source_id, outlet_id,
       row_number() OVER (PARTITION BY source_id, outlet_id ORDER BY -price_year, fuel_type)
           AS position,
       price_year, upper(fuel_type) AS grade,
       'RM' || round(avg_price_rm::DECIMAL(14, 4), 2) AS average,
       'RM' || round(min_price_rm, 2) || ' – RM' || round(max_price_rm, 2) AS price_range,
       coalesce(round(volatility_rm::DECIMAL(14, 4), 3)::VARCHAR, 'n/a') AS volatility,
       if(net_change_pct = 0, 'no change', coalesce(printf('%+.2f%%', net_change_pct), 'n/a'))
           AS net_change,
       weeks_up, weeks_down, weeks_flat
FROM annual_price_stats
QUALIFY price_year >= max(price_year) OVER (PARTITION BY source_id) - 4
