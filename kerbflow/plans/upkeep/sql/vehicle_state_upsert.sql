-- uses: scan_vehicles
WITH sightings AS (
    SELECT * EXCLUDE (qname, qnr) FROM vehicle_log
    UNION ALL
    SELECT bike_id, provider_id, lat, lon, is_disabled, is_reserved, last_updated + INTERVAL 1 HOUR
    FROM scan_vehicles
)
SELECT *, min(last_updated) OVER (PARTITION BY vehicle_id) AS first_seen
FROM sightings
WHERE vehicle_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id
    ORDER BY last_updated DESC, lat, lon, provider_id, is_disabled, is_reserved) = 1
