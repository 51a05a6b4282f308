-- uses: stage_prices
WITH matrix AS (
    PIVOT stage_prices
    ON fuel_type IN ('ron95', 'ron97', 'diesel', 'diesel_remote', 'ron95_capped', 'ron95_fleet',
                     'diesel_fleet', 'ron100')
    USING max(price_rm)
    GROUP BY source_id, outlet_id, price_date
), conflicts AS (
    SELECT source_id, outlet_id, price_date, count(*) > count(DISTINCT fuel_type) AS has_conflict
    FROM stage_prices GROUP BY ALL
)
SELECT * FROM matrix NATURAL JOIN conflicts
