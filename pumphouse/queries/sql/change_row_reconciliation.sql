-- uses: feed_cells, weekly_price_fact
WITH published AS (
    SELECT source_id, outlet_id, fuel_type, price_date, list(DISTINCT price_rm) AS stated
    FROM feed_cells
    WHERE series_type = 'change'
      AND outlet_id IS NOT NULL AND price_date IS NOT NULL AND price_rm IS NOT NULL
    GROUP BY ALL
), computed AS (
    SELECT source_id, outlet_id, fuel_type, price_date,
           list(coalesce(change_rm, 0)::DECIMAL(11, 4)) AS found
    FROM weekly_price_fact SEMI JOIN published USING (source_id)
    GROUP BY ALL
)
SELECT source_id, outlet_id, fuel_type, price_date,
       CASE WHEN len(stated) > 1 OR len(found) > 1 THEN 'ambiguous'
            WHEN found IS NULL THEN 'no_level'
            WHEN stated IS NULL THEN 'no_change_row'
            WHEN stated[1] <> found[1] THEN 'mismatch' END AS problem,
       if(problem = 'ambiguous', NULL, stated[1]) AS published_rm,
       if(problem = 'ambiguous', NULL, found[1]) AS computed_rm
FROM published NATURAL FULL JOIN computed
WHERE problem IS NOT NULL
