-- uses: stage_prices
SELECT * FROM stage_prices
