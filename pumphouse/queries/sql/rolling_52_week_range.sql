-- uses: trusted_prices
SELECT *, count(*) OVER year AS observations,
       min(price_rm) OVER year AS low_52w_rm,
       max(price_rm) OVER year AS high_52w_rm,
       round(sum((price_rm * 10000)::BIGINT) OVER year / observations) / 10000 AS avg_52w_rm,
       (price_rm > max(price_rm) OVER rest) IS TRUE AS new_high,
       (price_rm < min(price_rm) OVER rest) IS TRUE AS new_low
FROM trusted_prices
WINDOW series AS (PARTITION BY source_id, outlet_id, fuel_type ORDER BY price_date),
       year AS (series RANGE INTERVAL 363 DAY PRECEDING),
       rest AS (series RANGE BETWEEN INTERVAL 363 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
