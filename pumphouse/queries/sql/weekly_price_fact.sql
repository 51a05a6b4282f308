-- uses: stage_prices
-- Ratios are scaled to whole numbers before they are divided, so that exact halves stay exact.
SELECT source_id, outlet_id, fuel_type, price_date,
       year(price_date) AS price_year,
       month(price_date) AS price_month,
       price_rm,
       lag(price_rm) OVER series AS prev_price_rm,
       price_date - lag(price_date) OVER series AS days_since_prev,
       price_rm - prev_price_rm AS change_rm,
       round((change_rm * 10000)::BIGINT * 100000 / nullif((prev_price_rm * 10000)::BIGINT, 0))
           ::BIGINT / 1000 AS change_pct,
       coalesce(['decrease', 'unchanged', 'increase'][sign(change_rm) + 2], 'first_observation')
           AS movement,
       round(sum((price_rm * 10000)::BIGINT) OVER recent / count(*) OVER recent)::BIGINT / 10000
           AS rolling_avg_52w,
       count(*) OVER (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recency_rank
FROM stage_prices
WINDOW series AS (PARTITION BY source_id, outlet_id, fuel_type ORDER BY price_date, price_rm),
       recent AS (series ROWS 51 PRECEDING)
