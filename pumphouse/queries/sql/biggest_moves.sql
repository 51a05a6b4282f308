-- uses: weekly_price_fact
SELECT source_id, outlet_id, fuel_type, price_date,
       prev_price_rm, price_rm, change_rm, change_pct, movement,
       row_number() OVER by_size AS move_rank
FROM weekly_price_fact
WHERE movement IN ('increase', 'decrease')
WINDOW by_size AS (
    PARTITION BY source_id, outlet_id, fuel_type ORDER BY -abs(change_rm), recency_rank
)
QUALIFY move_rank <= 5
