-- uses: weekly_price_fact
WITH totals AS (
    SELECT source_id, outlet_id, fuel_type,
           head.price_date AS latest_price_date, head.price_rm AS latest_price_rm,
           head.change_rm AS latest_change_rm, head.change_pct AS latest_change_pct,
           head.movement AS latest_movement,
           list(past.price_rm) FILTER (head.price_date - past.price_date < 364) AS recent,
           max((past.price_date, past.price_rm))
               FILTER (past.price_date <= head.price_date - INTERVAL 12 MONTH) AS year_ago,
           min(past.price_rm) AS lowest, max(past.price_rm) AS highest,
           min(past.price_date) AS first_date, count(*) AS tracked,
           count(*) FILTER (past.change_rm <> 0) AS moved
    FROM weekly_price_fact head JOIN weekly_price_fact past USING (source_id, outlet_id, fuel_type)
    WHERE head.recency_rank = 1
    GROUP BY ALL
), scaled AS (
    SELECT *, (latest_price_rm * 10000)::HUGEINT AS now, (year_ago[2] * 10000)::BIGINT AS base,
           (list_sum(recent) * 10000)::BIGINT AS total
    FROM totals
)
SELECT source_id, outlet_id, fuel_type, COLUMNS('^latest_'),
       list_min(recent) AS low_52w_rm,
       list_max(recent) AS high_52w_rm,
       round(total / len(recent))::BIGINT / 10000 AS avg_52w_rm,
       round((now * len(recent) - total) * 10000 / nullif(total, 0))::BIGINT / 100
           AS pct_vs_52w_avg,
       year_ago[2] AS price_1y_ago_rm,
       round((now - base) * 10000 / nullif(base, 0))::BIGINT / 100 AS yoy_change_pct,
       lowest AS all_time_low_rm, highest AS all_time_high_rm, first_date AS first_price_date,
       tracked AS weeks_tracked, moved AS weeks_price_moved,
       round(moved * 1000 / nullif(tracked - 1, 0)) / 10 AS pct_weeks_price_moved
FROM scaled
