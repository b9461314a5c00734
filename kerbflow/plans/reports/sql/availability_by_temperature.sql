-- uses: hourly_sightings, hourly_temperature
WITH fleets AS (
    SELECT provider_id, nearest_hour, count(DISTINCT vehicle_id) FILTER (NOT is_disabled) AS fleet
    FROM hourly_sightings GROUP BY ALL
)
SELECT provider_id, (floor(degrees / 5) * 5)::INTEGER AS band_start, count(*) AS hours,
       avg(fleet) AS mean_vehicles, min(fleet) AS min_vehicles, max(fleet) AS max_vehicles
FROM fleets JOIN hourly_temperature USING (nearest_hour)
GROUP BY ALL
