-- uses: mobility_documents, typed_records, position_zones
WITH lists AS (
    SELECT DISTINCT feed, make_timestamp(polled * 1000000) AS listed
    FROM mobility_documents WHERE polled NOTNULL AND records NOTNULL
),
in_force AS (
    SELECT feed, last_updated,
           coalesce(max(listed) FILTER (listed <= last_updated), min(listed)) AS listed
    FROM (SELECT DISTINCT last_updated FROM typed_records), lists GROUP BY ALL
),
provided AS (
    SELECT r.* EXCLUDE (vehicle_type), p.vehicle_type, listed + INTERVAL 1 HOUR AS providers_at
    FROM typed_records AS r
    JOIN (SELECT last_updated, listed FROM in_force WHERE feed = 'providers') USING (last_updated)
    JOIN (
        SELECT DISTINCT last_updated AS listed, provider_id, name, vehicle_type, operator
        FROM typed_records WHERE feed = 'providers'
    ) AS p USING (listed, provider_id)
)
SELECT 'vehicles' AS source, bike_id AS entity_id, last_updated + INTERVAL 1 HOUR AS last_updated,
       qnr, NULL::INTEGER AS number_vehicles_available, providers_at, NULL::TIMESTAMP AS stations_at
FROM provided JOIN position_zones USING (lat, lon)
WHERE feed = 'vehicles' AND in_box AND qname NOTNULL
  AND provider_id IN ('glyvo', 'larkel-city-escooter', 'zippa.example')
UNION ALL
SELECT 'stations', station_id, last_updated + INTERVAL 1 HOUR, NULL, num_bikes_available,
       providers_at, listed + INTERVAL 1 HOUR
FROM provided
JOIN (SELECT last_updated, listed FROM in_force WHERE feed = 'information') USING (last_updated)
JOIN (
    SELECT DISTINCT last_updated AS listed, station_id, name, lat, lon, provider_id
    FROM typed_records WHERE feed = 'information' AND in_box
) USING (listed, station_id)
WHERE feed = 'status' AND vehicle_type IN ('Bike', 'E-Bike', 'E-CargoBike')
