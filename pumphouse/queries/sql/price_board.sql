-- uses: price_summary
SELECT source_id, outlet_id, fuel_type, upper(fuel_type) AS label, latest_price_rm,
       CASE WHEN latest_change_rm >= 0.005 THEN 'up' WHEN latest_change_rm <= -0.005 THEN 'down'
            ELSE 'flat' END AS direction,
       if(direction = 'flat', 'held steady',
          if(direction = 'up', '+', '') || round(latest_change_rm, 2) || ' ('
          || CASE WHEN pct IS NULL THEN 'n/a' WHEN abs(pct) < 0.005 THEN 'no change'
                  ELSE if(pct > 0, '+', '') || round(pct, 2) || '%' END || ')') AS delta
FROM (SELECT *, latest_change_pct::VARCHAR::DECIMAL(20, 3) AS pct FROM price_summary)
