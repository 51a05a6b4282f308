-- uses: gate_verdicts, weekly_price_fact
SELECT source_id,
       coalesce(feed.total, 0) AS raw_rows,
       coalesce(fact.total, 0) AS fact_rows,
       CASE WHEN raw_rows = 0 THEN 'refused_empty' WHEN blocked THEN 'blocked' ELSE 'published' END
           AS outcome,
       if(raw_rows > 0, failed_errors, NULL) AS failed_errors,
       if(raw_rows > 0, failed_warnings, NULL) AS failed_warnings,
       if(outcome = 'published', coalesce(fact.series, 0), 0) AS published_series,
       (outcome <> 'published')::BIGINT AS exit_code
FROM gate_verdicts
LEFT JOIN (SELECT source_id, count(*) AS total FROM fuel_feed GROUP BY ALL) feed USING (source_id)
LEFT JOIN (
    SELECT source_id, count(*) AS total, count(DISTINCT (outlet_id, fuel_type)) AS series
    FROM weekly_price_fact GROUP BY ALL
) fact USING (source_id)
