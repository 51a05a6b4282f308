WITH typed AS (
    SELECT DISTINCT notice_id, source_id, outlet_id,
           nullif(lower(trim(fuel_type, ' ')), '') AS fuel_type,
           if(strftime(TRY_CAST(effective_date AS DATE), '%Y-%m-%d') = effective_date
              AND length(effective_date) = 10 AND effective_date >= '0001',
              TRY_CAST(effective_date AS DATE), NULL) AS price_date,
           TRY_CAST(price::VARCHAR AS DECIMAL(10, 4)) AS price_rm,
           withdrawn IS TRUE AS withdrawn, announced_at
    FROM price_notices
)
SELECT *, CASE WHEN outlet_id IS NULL THEN 'no_outlet'
               WHEN fuel_type IS NULL THEN 'no_grade'
               WHEN price_date IS NULL THEN 'bad_date'
               WHEN announced_at IS NULL THEN 'no_time'
               WHEN withdrawn OR price_rm BETWEEN 0.50 AND 15.00 THEN 'accepted'
               WHEN price_rm IS NULL THEN 'no_price'
               ELSE 'implausible_price' END AS status
FROM typed
