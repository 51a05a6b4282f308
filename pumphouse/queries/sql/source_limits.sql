SELECT source_id,
       coalesce(price_min_rm, 0.50) AS price_min_rm,
       coalesce(price_max_rm, 15.00) AS price_max_rm,
       coalesce(max_days_since_latest, 21) AS max_days_since_latest,
       coalesce(max_weekly_move_rm, 1.50) AS max_weekly_move_rm,
       coalesce(fail_on_error, true) AS fail_on_error
FROM feed_sources
