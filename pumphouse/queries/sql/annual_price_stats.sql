-- uses: weekly_price_fact
SELECT source_id, outlet_id, fuel_type, price_year,
       count(*) AS weeks_observed,
       round(sum(ticks) / count(*))::BIGINT / 10000 AS avg_price_rm,
       min(price_rm) AS min_price_rm,
       max(price_rm) AS max_price_rm,
       max_price_rm - min_price_rm AS price_range_rm,
       round(sqrt((count(*) * sum(ticks * ticks) - sum(ticks) * sum(ticks))
                  / nullif(count(*) * (count(*) - 1), 0))) / 10000 AS volatility_rm,
       min((price_date, price_rm))[2] AS first_price_rm,
       max((price_date, price_rm))[2] AS last_price_rm,
       last_price_rm - first_price_rm AS net_change_rm,
       round((net_change_rm * 10000)::BIGINT * 10000 / nullif((first_price_rm * 10000)::BIGINT, 0))
           ::BIGINT / 100 AS net_change_pct,
       count(*) FILTER (change_rm > 0) AS weeks_up,
       count(*) FILTER (change_rm < 0) AS weeks_down,
       count(*) FILTER (change_rm = 0) AS weeks_flat
FROM (SELECT *, (price_rm * 10000)::HUGEINT AS ticks FROM weekly_price_fact)
GROUP BY source_id, outlet_id, fuel_type, price_year
