-- uses: biggest_moves
SELECT source_id,
       row_number() OVER (
           PARTITION BY source_id ORDER BY -abs(change_rm), outlet_id, fuel_type, move_rank
       ) AS position,
       outlet_id, fuel_type, move_rank, price_date, change_rm, change_pct, price_rm
FROM biggest_moves WHERE move_rank <= 3
