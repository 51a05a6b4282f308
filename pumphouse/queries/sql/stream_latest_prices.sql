-- uses: trusted_prices, winning_notices
WITH prices AS (
    SELECT * FROM trusted_prices
    ANTI JOIN winning_notices USING (source_id, outlet_id, fuel_type, price_date)
    UNION ALL
    SELECT source_id, outlet_id, fuel_type, price_date, price_rm
    FROM winning_notices WHERE NOT withdrawn
)
SELECT *, lead(price_rm) OVER newest_first AS prev_price_rm, price_rm - prev_price_rm AS change_rm,
       coalesce(['decrease', 'unchanged', 'increase'][sign(change_rm) + 2], 'first_observation')
           AS movement
FROM prices
WINDOW newest_first AS (PARTITION BY source_id, outlet_id, fuel_type ORDER BY price_date DESC)
QUALIFY row_number() OVER newest_first = 1
