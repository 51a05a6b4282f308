-- uses: snapshot_prices, snapshot_days
WITH highest AS (
    SELECT * REPLACE (max(price_rm) AS price_rm)
    FROM snapshot_prices JOIN snapshot_days USING (source_id, snapshot_date)
    GROUP BY ALL
), earlier AS (
    SELECT source_id, outlet_id, fuel_type, price_date, next_date AS snapshot_date,
           highest.snapshot_date AS previous_date, price_rm AS old_price_rm
    FROM highest WHERE next_date IS NOT NULL
), later AS (
    SELECT source_id, outlet_id, fuel_type, price_date, snapshot_date, previous_date,
           price_rm AS new_price_rm
    FROM highest WHERE previous_date IS NOT NULL
)
SELECT *, CASE WHEN old_price_rm <> new_price_rm THEN 'revised'
               WHEN new_price_rm IS NULL THEN 'removed'
               WHEN price_date <= previous_date THEN 'late'
               ELSE 'new' END AS kind
FROM earlier NATURAL FULL JOIN later
WHERE old_price_rm IS DISTINCT FROM new_price_rm
