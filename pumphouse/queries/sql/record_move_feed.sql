-- uses: weekly_price_fact
WITH records AS (
    SELECT source_id, outlet_id, fuel_type, price_date, price_rm, change_rm
    FROM weekly_price_fact
    QUALIFY abs(change_rm) > coalesce(max(abs(change_rm)) OVER (
        PARTITION BY source_id, outlet_id, fuel_type ORDER BY price_date, price_rm
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0)
)
SELECT *, row_number() OVER series AS record_number,
       lag(abs(change_rm)) OVER series AS previous_record_rm
FROM records
WINDOW series AS (PARTITION BY source_id, outlet_id, fuel_type ORDER BY price_date, price_rm)
