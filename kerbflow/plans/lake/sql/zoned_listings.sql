-- The listed scooter and bike stations that lie in a named zone, with their document.
-- uses: provided_records, position_zones
SELECT doc_id, station_id, name, provider_id, lat, lon, qname, qnr
FROM provided_records JOIN position_zones USING (lat, lon)
WHERE feed = 'information' AND in_box AND qname IS NOT NULL
  AND vehicle_type IN ('E-Scooter', 'Bike', 'E-Bike', 'E-CargoBike')
