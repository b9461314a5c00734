-- uses: hourly_sightings
WITH counted AS (
    SELECT provider_id, nearest_hour, qnr, count(*) AS no_of_vehicles
    FROM hourly_sightings WHERE NOT is_disabled AND qnr IS NOT NULL GROUP BY ALL
)
SELECT provider_id, nearest_hour, id AS weather_id, qnr AS location_id, no_of_vehicles,
       floor(epoch(time_request - nearest_hour))::BIGINT AS offset_seconds
FROM counted
LEFT JOIN weather_log
    ON time_request BETWEEN nearest_hour - INTERVAL 3 HOUR AND nearest_hour + INTERVAL 3 HOUR
QUALIFY row_number() OVER (PARTITION BY provider_id, nearest_hour, qnr
    ORDER BY abs(epoch(time_request - nearest_hour)), time_request, id) = 1
