-- uses: snapshot_quality_backfill, snapshot_prices
WITH runs AS (
    SELECT source_id, snapshot_date,
           bool_or(severity = 'error' AND NOT passed AND coalesce(fail_on_error, true)) AS blocked
    FROM snapshot_quality_backfill LEFT JOIN feed_sources USING (source_id)
    GROUP BY ALL
), served AS (
    SELECT *, (
        SELECT max(snapshot_date) FROM runs AS earlier
        WHERE earlier.source_id = runs.source_id AND earlier.snapshot_date <= runs.snapshot_date
          AND NOT earlier.blocked
    ) AS served_snapshot_date
    FROM runs
), latest AS (
    SELECT source_id, snapshot_date AS served_snapshot_date, price_date,
           price_rm - lead(price_rm) OVER backwards AS change_rm
    FROM snapshot_prices
    WINDOW backwards AS (
        PARTITION BY snapshot_date, source_id, outlet_id, fuel_type
        ORDER BY price_date DESC, price_rm DESC
    )
    QUALIFY row_number() OVER backwards = 1
)
SELECT source_id, snapshot_date, if(blocked, 'blocked', 'published') AS outcome,
       served_snapshot_date, max(price_date) AS latest_date, count(price_date) AS series,
       count(*) FILTER (change_rm <> 0) AS movers
FROM served LEFT JOIN latest USING (source_id, served_snapshot_date)
GROUP BY ALL
