SELECT DISTINCT provider_id, name, vehicle_type
FROM providers
WHERE vehicle_type IN ('E-Scooter', 'Bike', 'E-Bike', 'E-CargoBike')
