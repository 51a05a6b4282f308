-- uses: prices_after_notices as stage_prices, weekly_price_fact
SELECT * FROM weekly_price_fact
