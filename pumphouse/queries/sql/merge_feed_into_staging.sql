-- uses: newest_snapshot_prices, stage_prices
WITH compared AS (
    SELECT source_id, outlet_id, fuel_type, was IS NOT NULL AS before,
           now IS NOT NULL OR source_id NOT IN (SELECT source_id FROM fuel_feed) AS after
    FROM (SELECT *, true AS was FROM newest_snapshot_prices)
    FULL JOIN (SELECT *, true AS now FROM stage_prices)
        USING (source_id, outlet_id, fuel_type, price_date, price_rm)
)
SELECT source_id,
       count(*) FILTER (before) AS rows_before,
       count(*) FILTER (NOT before) AS inserted,
       count(*) FILTER (NOT after) AS deleted,
       count(*) FILTER (after) AS rows_after,
       count(DISTINCT (outlet_id, fuel_type)) FILTER (before <> after) AS series_touched
FROM compared GROUP BY source_id
