-- uses: newest_snapshot_rows as fuel_feed, price_summary, annual_price_stats, biggest_moves
WITH stored AS (
    SELECT source_id, 'raw_fuel_price' AS table_name FROM fuel_feed
    UNION ALL SELECT source_id, 'stg_fuel_price' FROM stage_prices
    UNION ALL SELECT source_id, 'fct_fuel_price_weekly' FROM weekly_price_fact
    UNION ALL SELECT source_id, 'mart_fuel_price_summary' FROM price_summary
    UNION ALL SELECT source_id, 'mart_annual_stats' FROM annual_price_stats
    UNION ALL SELECT source_id, 'mart_biggest_moves' FROM biggest_moves
), expected AS (
    SELECT source_id, max(snapshot_date) AS snapshot_date,
           unnest(['raw_fuel_price', 'stg_fuel_price', 'fct_fuel_price_weekly',
                   'mart_fuel_price_summary', 'mart_annual_stats', 'mart_biggest_moves'])
               AS table_name
    FROM feed_snapshots GROUP BY source_id
)
SELECT source_id, table_name, snapshot_date, count(stored.source_id) AS row_count
FROM expected LEFT JOIN stored USING (source_id, table_name)
GROUP BY ALL
