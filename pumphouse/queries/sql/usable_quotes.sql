SELECT quote_date, usd_per_barrel FROM crude_quotes WHERE isfinite(usd_per_barrel)
