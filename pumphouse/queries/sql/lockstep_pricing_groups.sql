-- uses: trusted_prices
WITH RECURSIVE quarters AS (
    SELECT outlet_id, string_agg(price_date || '=' || price_rm ORDER BY price_date) AS path
    FROM trusted_prices WHERE fuel_type = 'ron95'
    GROUP BY source_id, outlet_id, date_trunc('quarter', price_date)
    HAVING count(*) >= 8 AND count(DISTINCT price_rm) >= 4
), links AS (
    SELECT DISTINCT a.outlet_id AS here, b.outlet_id AS there
    FROM quarters a JOIN quarters b USING (path)
), reach AS (
    SELECT DISTINCT outlet_id, outlet_id AS reached FROM trusted_prices WHERE fuel_type = 'ron95'
    UNION
    SELECT outlet_id, there FROM reach JOIN links ON reached = here
)
SELECT outlet_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY outlet_id
