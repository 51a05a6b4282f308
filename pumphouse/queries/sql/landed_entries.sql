-- Today's manifest entries, without their column lists and fingerprints.
SELECT source_id, DATE '2025-10-09' AS snapshot_date,
       TIMESTAMPTZ '2025-10-09 03:00:00+00' AS fetched_at_utc, url AS origin,
       count(*) AS row_count, min(date) AS min_date, max(date) AS max_date
FROM feed_sources JOIN fuel_feed USING (source_id)
GROUP BY source_id, url
