-- Different enabled vehicles in every numbered zone and polled hour.
-- uses: hourly_sightings
WITH grid AS (
    SELECT qnr, unnest((SELECT list(DISTINCT nearest_hour) FROM hourly_sightings)) AS nearest_hour
    FROM (SELECT DISTINCT qnr FROM vehicle_log WHERE qnr IS NOT NULL)
)
SELECT qnr, nearest_hour, count(DISTINCT vehicle_id) FILTER (NOT is_disabled) AS supply
FROM grid LEFT JOIN hourly_sightings USING (qnr, nearest_hour)
GROUP BY ALL
