-- The facts of a lake filled from the feeds alone: with the late polls, and without them.
-- uses: provided_records, position_zones, located_status, zoned_listings, lake_providers
-- uses: weather_observations, lake_weather_info
WITH kinds AS (
    SELECT DISTINCT provider_id, name, vehicle_type FROM lake_providers
    WHERE vehicle_type IN ('E-Scooter', 'Bike', 'E-Bike', 'E-CargoBike')
),
counted AS (
    SELECT false AS is_docked, provider_id, qnr, 1 AS vehicles, last_updated, fetched_at
    FROM provided_records JOIN position_zones USING (lat, lon)
    WHERE feed = 'vehicles' AND in_box AND qname IS NOT NULL AND NOT is_disabled
      AND provider_id IN ('glyvo', 'larkel-city-escooter', 'zippa.example')
    UNION ALL
    SELECT true, s.provider_id, qnr, coalesce(num_bikes_available, 0), last_updated, fetched_at
    FROM located_status AS r
    JOIN (SELECT DISTINCT station_id, name, qnr, provider_id FROM zoned_listings) AS s
        USING (station_id)
    JOIN kinds ON kinds.provider_id = s.provider_id
    WHERE r.vehicle_type IN ('Bike', 'E-Bike', 'E-CargoBike') AND is_renting AND qnr IS NOT NULL
),
staged AS (
    SELECT *, unnest(if(fetched_at > last_updated + INTERVAL 2 HOUR, [true], [true, false]))
               AS with_late
    FROM counted
),
totals AS (
    SELECT with_late, is_docked, provider_id, qnr, sum(vehicles) AS vehicles,
           date_trunc('hour', last_updated + INTERVAL 90 MINUTE) AS nearest_hour
    FROM staged GROUP BY ALL
),
observations AS (
    SELECT row_number() OVER (ORDER BY time_request, doc_id) AS id, weather_id,
           date_trunc('hour', time_request + INTERVAL 30 MINUTE) AS nearest_hour
    FROM weather_observations
)
SELECT with_late, provider_id, nearest_hour, id AS weather_id, qnr AS location_id,
       vehicles::BIGINT AS no_of_vehicles
FROM totals
LEFT JOIN kinds USING (provider_id)
JOIN observations USING (nearest_hour)
LEFT JOIN (SELECT DISTINCT * FROM lake_weather_info) USING (weather_id)
