-- uses: hourly_sightings, hourly_observations
SELECT provider_id, nearest_hour, id AS weather_id, qnr AS location_id, count(*) AS no_of_vehicles
FROM hourly_sightings JOIN hourly_observations USING (nearest_hour)
WHERE NOT is_disabled AND qnr IS NOT NULL
GROUP BY ALL
