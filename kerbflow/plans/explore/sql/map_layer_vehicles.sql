-- uses: provided_records
SELECT last_updated, lat, lon, provider_id, vehicle_type
FROM provided_records
WHERE feed = 'vehicles' AND in_box
  AND vehicle_type IN ('E-Scooter', 'Bike', 'E-Bike', 'E-CargoBike')
