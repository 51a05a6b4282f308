-- uses: price_summary, gate_verdicts, ingestion_coverage
SELECT source_id, outlet_id,
       strftime(max(latest_price_date), '%d %B %Y') AS latest_week,
       string_agg(upper(fuel_type) || if(latest_change_rm < 0, ' -', ' +')
                  || round(abs(latest_change_rm), 2) || ' to RM' || round(latest_price_rm, 2),
                  '; ' ORDER BY fuel_type) FILTER (latest_change_rm <> 0) AS movers,
       count(*) AS grades,
       count(*) FILTER (pct_vs_52w_avg > 0) AS grades_above,
       count(*) FILTER (pct_vs_52w_avg < 0) AS grades_below,
       upper(first(fuel_type ORDER BY pct_weeks_price_moved NULLS LAST, fuel_type))
           AS steadiest_grade,
       min(pct_weeks_price_moved) AS steadiest_pct,
       is_sample
FROM price_summary JOIN gate_verdicts USING (source_id) JOIN ingestion_coverage USING (source_id)
WHERE NOT blocked
GROUP BY source_id, outlet_id, is_sample
