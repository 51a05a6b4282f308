-- uses: snapshot_rows_known_earlier as fuel_feed, price_summary, snapshot_days_known_earlier
SELECT * FROM price_summary JOIN snapshot_days_known_earlier USING (source_id)
