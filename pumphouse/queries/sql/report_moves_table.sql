-- uses: biggest_moves
SELECT source_id, outlet_id,
       row_number() OVER (PARTITION BY source_id, outlet_id ORDER BY fuel_type, move_rank)
           AS position,
       upper(fuel_type) AS grade,
       strftime(price_date, '%d %b %Y') AS week,
       if(change_rm < 0, '-', '+') || round(abs(change_rm), 2) AS move,
       CASE WHEN pct IS NULL THEN 'n/a' WHEN pct = 0 THEN 'no change'
            ELSE if(pct < 0, '-', '+') || round(abs(pct), 2) || '%' END AS move_pct,
       'RM' || round(price_rm, 2) AS price_after
FROM (SELECT *, change_pct::VARCHAR::DECIMAL(20, 3) AS pct FROM biggest_moves)
WHERE move_rank <= 3
