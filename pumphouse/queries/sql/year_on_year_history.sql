-- uses: trusted_prices
SELECT now.*, old.price_date AS year_ago_date, old.price_rm AS price_1y_ago_rm,
       round(((now.price_rm - old.price_rm) * 10000)::BIGINT * 10000
             / (old.price_rm * 10000)::BIGINT)::BIGINT / 100 AS yoy_change_pct
FROM trusted_prices now
ASOF LEFT JOIN trusted_prices old
    ON now.source_id = old.source_id AND now.outlet_id = old.outlet_id
   AND now.fuel_type = old.fuel_type
   AND (now.price_date - INTERVAL 12 MONTH)::DATE >= old.price_date
