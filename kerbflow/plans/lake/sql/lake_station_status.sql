-- uses: located_status
SELECT station_id, is_installed, is_renting, is_returning,
       num_bikes_available AS number_vehicles_available,
       last_updated + INTERVAL 1 HOUR AS last_updated
FROM located_status
WHERE vehicle_type IN ('Bike', 'E-Bike', 'E-CargoBike')
