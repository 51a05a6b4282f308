-- uses: newest_snapshot_prices, stage_prices
WITH sides AS (
    SELECT *, true AS is_old FROM newest_snapshot_prices
    UNION ALL
    SELECT *, false FROM stage_prices SEMI JOIN feed_snapshots USING (source_id)
)
SELECT source_id, fuel_type,
       count(DISTINCT outlet_id) FILTER (is_old) AS outlets_before,
       count(DISTINCT outlet_id) FILTER (NOT is_old) AS outlets_now,
       CASE WHEN fuel_type NOT IN (SELECT lower(column_name) FROM (DESCRIBE feed_snapshots))
                THEN 'new_column'
            WHEN outlets_before = 0 THEN 'added'
            WHEN outlets_now = 0 THEN 'dropped'
            ELSE 'kept' END AS status
FROM sides GROUP BY source_id, fuel_type
