-- uses: provided_records
SELECT bike_id AS id, lat, lon, is_disabled, is_reserved, provider_id,
       last_updated + INTERVAL 2 HOUR AS last_updated
FROM provided_records
WHERE feed = 'vehicles' AND in_box AND vehicle_type = 'E-Bike'
