-- uses: accepted_notices
SELECT DISTINCT ON (source_id, outlet_id, fuel_type, price_date) *
FROM accepted_notices
ORDER BY announced_at DESC, notice_id DESC
