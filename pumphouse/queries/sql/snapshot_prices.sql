-- Every held snapshot, staged on its own.
SELECT DISTINCT source_id, outlet_id, lower(trim(grade)) AS fuel_type, date AS price_date,
       TRY_CAST(cell::VARCHAR AS DECIMAL(10, 4)) AS price_rm, snapshot_date
FROM (SELECT * EXCLUDE (series_type, remark) FROM feed_snapshots WHERE series_type = 'level')
UNPIVOT (cell FOR grade IN (COLUMNS(* EXCLUDE (snapshot_date, source_id, outlet_id, date))))
WHERE outlet_id IS NOT NULL AND date IS NOT NULL AND price_rm IS NOT NULL
