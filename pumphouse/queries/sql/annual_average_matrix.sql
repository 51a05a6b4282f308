-- uses: annual_price_stats
PIVOT annual_price_stats
ON fuel_type IN ('ron95', 'ron97', 'diesel', 'diesel_remote', 'ron95_capped', 'ron95_fleet',
                 'diesel_fleet', 'ron100')
USING max(avg_price_rm)
GROUP BY source_id, outlet_id, price_year
