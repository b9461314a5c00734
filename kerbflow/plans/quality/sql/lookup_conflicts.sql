WITH stored AS (
    SELECT 'providers' AS source, provider_id AS lookup_key, [name, vehicle_type] AS version
    FROM providers
    UNION ALL SELECT 'station_loc', station_id, [name, qnr::VARCHAR, provider_id] FROM station_loc
    UNION ALL SELECT 'weather_info', weather_id, [description, main] FROM weather_info
)
SELECT source, lookup_key, count(DISTINCT version) AS versions, count(*) AS stored_rows
FROM stored WHERE lookup_key IS NOT NULL
GROUP BY ALL HAVING versions > 1
