-- uses: snapshot_days_known_earlier
SELECT * EXCLUDE (snapshot_date)
FROM feed_snapshots SEMI JOIN snapshot_days_known_earlier USING (source_id, snapshot_date)
