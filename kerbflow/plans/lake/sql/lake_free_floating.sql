-- uses: provided_records, position_zones
SELECT bike_id AS vehicle_id, provider_id, lat, lon, is_disabled, is_reserved,
       last_updated + INTERVAL 1 HOUR AS last_updated, qname, qnr
FROM provided_records JOIN position_zones USING (lat, lon)
WHERE feed = 'vehicles' AND in_box AND qname IS NOT NULL
  AND provider_id IN ('glyvo', 'larkel-city-escooter', 'zippa.example')
