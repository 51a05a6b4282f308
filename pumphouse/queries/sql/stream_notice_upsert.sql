-- uses: winning_notices
SELECT source_id, outlet_id, fuel_type, price_date, price_rm, notice_id, announced_at
FROM winning_notices WHERE NOT withdrawn
