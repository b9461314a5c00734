-- uses: scan_vehicles
SELECT DISTINCT bike_id AS vehicle_id, provider_id, lat, lon, is_disabled, is_reserved,
       last_updated + INTERVAL 1 HOUR AS last_updated
FROM scan_vehicles WHERE bike_id IS NOT NULL
