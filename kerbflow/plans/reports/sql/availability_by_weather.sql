-- uses: fact_availability, dim_weather, dim_provider
WITH labelled AS (
    SELECT weather_id, no_of_vehicles, coalesce(main, 'unknown') AS main,
           coalesce(vehicle_type, 'unknown') AS vehicle_type
    FROM (SELECT DISTINCT * FROM fact_availability)
    JOIN (SELECT DISTINCT weather_id, main FROM dim_weather) USING (weather_id)
    LEFT JOIN (SELECT DISTINCT provider_id, vehicle_type FROM dim_provider) USING (provider_id)
),
observed AS (SELECT main, count(DISTINCT weather_id) AS observations FROM labelled GROUP BY ALL)
SELECT main, vehicle_type, observations, sum(no_of_vehicles)::BIGINT AS vehicles,
       sum(no_of_vehicles) / observations AS mean_vehicles
FROM labelled JOIN observed USING (main)
GROUP BY main, vehicle_type, observations
