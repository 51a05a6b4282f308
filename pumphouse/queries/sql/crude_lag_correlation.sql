-- uses: weekly_pump_changes, usable_quotes
WITH lagged AS (
    SELECT *, price_date - 7 * lag_weeks::INTEGER AS day
    FROM (SELECT *, unnest(range(9)) AS lag_weeks FROM weekly_pump_changes)
), paired AS (
    SELECT lagged.*, later.usd_per_barrel - earlier.usd_per_barrel AS crude
    FROM lagged
    ASOF JOIN usable_quotes later ON day >= later.quote_date
    ASOF JOIN usable_quotes earlier ON day - 7 >= earlier.quote_date
)
SELECT region, fuel_type, lag_weeks, count(*) AS pairs,
       if(min(pump) < max(pump) AND min(crude) < max(crude), corr(pump, crude), NULL) AS correlation
FROM paired GROUP BY ALL
