SELECT *, date_trunc('hour', last_updated + INTERVAL 30 MINUTE) AS nearest_hour FROM vehicle_log
