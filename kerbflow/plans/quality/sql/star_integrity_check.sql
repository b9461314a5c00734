-- uses: fact_availability, dim_provider, dim_time, dim_weather, dim_location
WITH reached AS (
    SELECT 'provider' AS dimension, provider_id IS NULL AS no_key,
           (SELECT count(*) FROM dim_provider AS d WHERE d.provider_id = f.provider_id) AS n
    FROM fact_availability AS f
    UNION ALL
    SELECT 'time', nearest_hour IS NULL,
           (SELECT count(*) FROM dim_time AS d WHERE d.nearest_hour = f.nearest_hour)
    FROM fact_availability AS f
    UNION ALL
    SELECT 'weather', weather_id IS NULL,
           (SELECT count(*) FROM dim_weather AS d WHERE d.weather_id = f.weather_id)
    FROM fact_availability AS f
    UNION ALL
    SELECT 'location', location_id IS NULL,
           (SELECT count(*) FROM dim_location AS d WHERE d.qnr = f.location_id)
    FROM fact_availability AS f
)
SELECT dimension, count(*) FILTER (no_key) AS null_keys,
       count(*) FILTER (NOT no_key AND n = 0) AS orphans,
       count(*) FILTER (n = 1) AS matched, count(*) FILTER (n > 1) AS ambiguous
FROM (SELECT unnest(['provider', 'time', 'weather', 'location']) AS dimension)
LEFT JOIN reached USING (dimension)
GROUP BY ALL
