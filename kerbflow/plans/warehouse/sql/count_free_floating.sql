-- uses: hourly_sightings
SELECT provider_id, nearest_hour, qnr AS location_id, count(*) AS no_of_vehicles
FROM hourly_sightings WHERE NOT is_disabled GROUP BY ALL
