-- uses: provided_records
SELECT bike_id AS vehicle_id, provider_id, lat, lon, is_disabled, is_reserved,
       last_updated + INTERVAL 2 HOUR AS last_updated
FROM provided_records
WHERE feed = 'vehicles' AND in_box
  AND provider_id IN ('glyvo', 'larkel-city-escooter', 'zippa.example')
