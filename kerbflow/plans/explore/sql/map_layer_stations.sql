-- uses: located_status
SELECT last_updated, lat, lon, provider_id, vehicle_type
FROM located_status
WHERE vehicle_type IN ('E-Scooter', 'Bike', 'E-Bike', 'E-CargoBike')
