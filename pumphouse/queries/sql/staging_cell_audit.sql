-- uses: feed_cells, stage_prices
WITH fates AS (
    SELECT source_id, fuel_type,
           CASE WHEN series_type IS DISTINCT FROM 'level' THEN 'other_kind'
                WHEN price_date IS NULL OR outlet_id IS NULL THEN 'no_key'
                WHEN cell IS NULL OR isnan(cell) THEN 'missing'
                WHEN price_rm IS NULL THEN 'rejected'
                ELSE 'typed' END AS fate
    FROM feed_cells
), kept AS (
    SELECT source_id, fuel_type, count(*) AS observations FROM stage_prices GROUP BY ALL
)
SELECT source_id, fuel_type,
       list_position(['ron95', 'ron97', 'diesel', 'diesel_remote', 'ron95_capped', 'ron95_fleet',
                      'diesel_fleet', 'ron100'], fuel_type)::BIGINT AS column_position,
       count(*) AS cells,
       count(*) FILTER (fate = 'other_kind') AS other_kind,
       count(*) FILTER (fate = 'no_key') AS no_key,
       count(*) FILTER (fate = 'missing') AS missing,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'typed') - coalesce(observations, 0) AS repeated,
       coalesce(observations, 0) AS staged
FROM fates LEFT JOIN kept USING (source_id, fuel_type)
GROUP BY source_id, fuel_type, observations
