-- uses: regional_prices
WITH centred AS (
    SELECT *, count(*) OVER day AS peers, median((price_rm * 10000)::BIGINT) OVER day AS middle,
           abs((price_rm * 10000)::BIGINT - middle) AS distance
    FROM regional_prices
    WINDOW day AS (PARTITION BY region, fuel_type, price_date)
), scaled AS (
    SELECT *, median(distance) OVER (PARTITION BY region, fuel_type, price_date) AS spread
    FROM centred
)
SELECT source_id, outlet_id, fuel_type, price_date, price_rm, region, peers,
       middle / 10000 AS median_rm, spread / 10000 AS mad_rm
FROM scaled WHERE peers >= 3 AND distance > greatest(5 * spread, 2500)
