-- uses: accepted_notices
WITH marked AS (
    SELECT *, announced_at > INTERVAL 504 HOUR + lag(announced_at) OVER (
        PARTITION BY source_id, outlet_id ORDER BY announced_at
    ) AS after_silence
    FROM accepted_notices
), numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (
        PARTITION BY source_id, outlet_id ORDER BY announced_at
    ) AS session
    FROM marked
)
SELECT source_id, outlet_id, min(announced_at) AS first_at, max(announced_at) AS last_at,
       count(*) AS notices, count(DISTINCT fuel_type) AS grades
FROM numbered GROUP BY source_id, outlet_id, session
