-- uses: snapshot_prices, snapshot_days
WITH marked AS (
    SELECT *, previous_date IS DISTINCT FROM lag(snapshot_date) OVER sightings AS returned
    FROM snapshot_prices JOIN snapshot_days USING (source_id, snapshot_date)
    WINDOW sightings AS (
        PARTITION BY source_id, outlet_id, fuel_type, price_date, price_rm ORDER BY snapshot_date
    )
), numbered AS (
    SELECT *, count(*) FILTER (returned) OVER (
        PARTITION BY source_id, outlet_id, fuel_type, price_date, price_rm ORDER BY snapshot_date
    ) AS run
    FROM marked
)
SELECT source_id, outlet_id, fuel_type, price_date, price_rm, min(snapshot_date) AS valid_from,
       last(next_date ORDER BY snapshot_date) AS valid_to, count(*) AS snapshots
FROM numbered
GROUP BY source_id, outlet_id, fuel_type, price_date, price_rm, run
