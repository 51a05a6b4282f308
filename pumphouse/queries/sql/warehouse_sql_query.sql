-- uses: price_summary
SELECT source_id, outlet_id, fuel_type, latest_price_rm, pct_vs_52w_avg, yoy_change_pct
FROM price_summary
