-- uses: trusted_prices
WITH spreads AS (
    SELECT source_id, outlet_id, grade.fuel_type, year(price_date) AS price_year,
           grade.price_rm - petrol.price_rm AS spread
    FROM trusted_prices grade JOIN trusted_prices petrol USING (source_id, outlet_id, price_date)
    WHERE grade.fuel_type <> 'ron95' AND petrol.fuel_type = 'ron95'
)
SELECT source_id, outlet_id, fuel_type, price_year, count(*) AS pairs,
       min(spread) AS min_spread_rm, max(spread) AS max_spread_rm,
       round(sum((spread * 10000)::BIGINT) / count(*))::BIGINT / 10000 AS avg_spread_rm,
       count(*) FILTER (spread < 0) AS dates_cheaper
FROM spreads GROUP BY ALL
