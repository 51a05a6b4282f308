-- uses: accepted_notices
SELECT source_id, fuel_type,
       to_timestamp(floor(epoch(announced_at) / 604800) * 604800) AS window_start,
       count(*) AS notices,
       count(*) FILTER (withdrawn) AS withdrawals,
       count(*) FILTER (received_at > announced_at + INTERVAL 24 HOUR) AS late_notices,
       min(price) AS min_price_rm, max(price) AS max_price_rm,
       sum((price * 10000)::BIGINT) / nullif(count(price), 0) / 10000 AS avg_price_rm
FROM (SELECT *, if(withdrawn, NULL, price_rm) AS price FROM accepted_notices)
JOIN (SELECT DISTINCT notice_id, received_at FROM price_notices) USING (notice_id)
GROUP BY ALL
