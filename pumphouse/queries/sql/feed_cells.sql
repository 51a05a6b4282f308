-- Every grade cell of the feed, empty ones included.
SELECT source_id, outlet_id, series_type, date AS price_date, lower(trim(grade)) AS fuel_type,
       cell, TRY_CAST(cell::VARCHAR AS DECIMAL(10, 4)) AS price_rm
FROM (SELECT * EXCLUDE (remark) FROM fuel_feed)
UNPIVOT INCLUDE NULLS (
    cell FOR grade IN (COLUMNS(* EXCLUDE (source_id, outlet_id, series_type, date)))
)
