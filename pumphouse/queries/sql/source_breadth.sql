-- uses: price_summary
WITH totals AS (
    SELECT source_id, max(latest_price_date) AS latest_date, count(*) AS series,
           count(*) FILTER (latest_change_rm <> 0) AS movers,
           count(*) FILTER (pct_vs_52w_avg > 0) AS above,
           count(*) FILTER (pct_vs_52w_avg < 0) AS below
    FROM price_summary GROUP BY ALL
), steadiest AS (
    SELECT DISTINCT ON (source_id) source_id, outlet_id AS steadiest_outlet_id,
           fuel_type AS steadiest_fuel_type, pct_weeks_price_moved AS steadiest_pct
    FROM price_summary ORDER BY pct_weeks_price_moved NULLS LAST, outlet_id, fuel_type
)
SELECT * FROM totals JOIN steadiest USING (source_id)
