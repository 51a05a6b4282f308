-- uses: main_grade_prices
SELECT source_id, outlet_id, span, count(*) AS observations,
       min(price_rm) AS low_rm, max(price_rm) AS high_rm
FROM main_grade_prices
JOIN (VALUES ('1Y', 12), ('5Y', 60), ('All', NULL)) spans(span, months)
    ON months IS NULL OR price_date >= last_date - to_months(months)
GROUP BY ALL
