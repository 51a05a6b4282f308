-- uses: accepted_notices, trusted_prices
SELECT notice_id, notice.source_id, notice.outlet_id, notice.fuel_type, notice.price_date,
       notice.price_rm, base.price_date AS base_date, base.price_rm AS base_price_rm,
       notice.price_rm - base.price_rm AS change_rm
FROM accepted_notices notice
ASOF JOIN trusted_prices base
    ON notice.source_id = base.source_id AND notice.outlet_id = base.outlet_id
   AND notice.fuel_type = base.fuel_type AND notice.price_date > base.price_date
LEFT JOIN feed_sources ON feed_sources.source_id = notice.source_id
WHERE NOT withdrawn AND abs(change_rm) > coalesce(max_weekly_move_rm, 1.50)
