-- uses: regional_prices
SELECT fuel_type,
       ['region_year', 'region', 'year', 'all'][grouping(region, price_year) + 1] AS grouping_level,
       region, price_year, count(*) AS observations, count(DISTINCT outlet_id) AS outlets,
       min(price_rm) AS min_price_rm, max(price_rm) AS max_price_rm,
       sum((price_rm * 10000)::BIGINT) / count(*) / 10000 AS avg_price_rm
FROM (SELECT *, year(price_date) AS price_year FROM regional_prices)
GROUP BY fuel_type, CUBE (region, price_year)
