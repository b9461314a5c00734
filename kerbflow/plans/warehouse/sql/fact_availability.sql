-- uses: hourly_sightings, hourly_status, worded_observations, dim_provider
WITH free_floating AS (
    SELECT provider_id, nearest_hour, qnr, count(*) AS vehicles
    FROM hourly_sightings WHERE NOT is_disabled GROUP BY ALL
),
docked AS (
    SELECT provider_id, nearest_hour, qnr, coalesce(sum(number_vehicles_available), 0) AS vehicles
    FROM hourly_status
    JOIN (SELECT DISTINCT station_id, name, qnr, provider_id FROM station_loc) USING (station_id)
    JOIN dim_provider USING (provider_id)
    WHERE is_renting AND qnr IS NOT NULL
    GROUP BY ALL
),
both_kinds AS (
    SELECT free_floating.* FROM free_floating LEFT JOIN dim_provider USING (provider_id)
    UNION ALL
    SELECT docked.* FROM docked JOIN dim_provider USING (provider_id)
)
SELECT provider_id, nearest_hour, id AS weather_id, qnr AS location_id,
       vehicles::BIGINT AS no_of_vehicles
FROM both_kinds JOIN worded_observations USING (nearest_hour)
