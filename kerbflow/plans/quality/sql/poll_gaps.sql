-- uses: hourly_sightings, hourly_status, hourly_observations
WITH covered AS (
    SELECT 'vehicle_log' AS source, provider_id AS entity, nearest_hour FROM hourly_sightings
    UNION SELECT 'station_status', station_id, nearest_hour FROM hourly_status
    UNION SELECT 'weather_log', 'city', nearest_hour FROM hourly_observations
),
paired AS (
    SELECT *, lead(nearest_hour) OVER (PARTITION BY source, entity ORDER BY nearest_hour) AS resumed
    FROM covered
)
SELECT source, entity, nearest_hour + INTERVAL 1 HOUR AS first_hour,
       resumed - INTERVAL 1 HOUR AS last_hour, date_diff('hour', nearest_hour, resumed) - 1 AS hours
FROM paired
WHERE resumed > nearest_hour + INTERVAL 1 HOUR
