-- uses: price_summary
SELECT source_id, outlet_id, upper(fuel_type) AS grade,
       'RM' || round(latest_price_rm, 2) AS latest,
       CASE sign(latest_change_rm) WHEN 0 THEN 'no change'
            WHEN 1 THEN '+' || round(latest_change_rm, 2)
            WHEN -1 THEN '-' || round(-latest_change_rm, 2) ELSE 'n/a' END AS week_on_week,
       'RM' || round(low_52w_rm, 2) || ' – RM' || round(high_52w_rm, 2) AS range_52w,
       if(pct_vs_52w_avg = 0, 'no change', coalesce(printf('%+.2f%%', pct_vs_52w_avg), 'n/a'))
           AS vs_52w_avg,
       if(yoy_change_pct = 0, 'no change', coalesce(printf('%+.2f%%', yoy_change_pct), 'n/a'))
           AS year_on_year,
       weeks_tracked
FROM price_summary
