-- The true numbers that the daily sketches estimate.
-- uses: hourly_sightings
WITH seen AS (
    SELECT qnr, nearest_hour::DATE AS day, vehicle_id, count(*) AS n
    FROM hourly_sightings
    WHERE NOT is_disabled AND vehicle_id IS NOT NULL AND qnr IS NOT NULL
    GROUP BY ALL
)
SELECT qnr, service_date, (sum(n) FILTER (day = service_date))::BIGINT AS sightings,
       count(*) FILTER (day = service_date) AS vehicles_day,
       count(DISTINCT vehicle_id) AS vehicles_week
FROM (SELECT DISTINCT qnr, day AS service_date FROM seen) JOIN seen USING (qnr)
WHERE day BETWEEN service_date - 6 AND service_date
GROUP BY qnr, service_date
