WITH copies AS (
    SELECT 'vehicle_log' AS source, last_updated, n
    FROM (SELECT *, count(*) AS n FROM vehicle_log GROUP BY ALL)
    UNION ALL
    SELECT 'station_status', last_updated, n
    FROM (SELECT *, count(*) AS n FROM station_status GROUP BY ALL)
)
SELECT source, (last_updated + INTERVAL 30 MINUTE)::DATE AS service_date,
       sum(n)::BIGINT AS rows_before, count(*) AS rows_after, count(DISTINCT last_updated) AS polls
FROM copies GROUP BY ALL
