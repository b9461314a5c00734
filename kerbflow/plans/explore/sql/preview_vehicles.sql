SELECT * FROM vehicle_log
ORDER BY last_updated, provider_id, vehicle_id NULLS LAST, lat, lon, is_disabled NULLS LAST,
         is_reserved NULLS LAST, qname, qnr NULLS LAST
LIMIT 5
