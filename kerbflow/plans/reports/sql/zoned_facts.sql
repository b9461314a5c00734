-- uses: fact_availability
SELECT DISTINCT provider_id, nearest_hour, location_id, no_of_vehicles
FROM fact_availability WHERE location_id IS NOT NULL
