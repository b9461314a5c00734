-- uses: hourly_sightings, position_zones
WITH older AS (
    SELECT *, date_trunc('hour', last_updated - INTERVAL 30 MINUTE) AS nearest_hour
    FROM (SELECT DISTINCT * FROM legacy_log) JOIN position_zones USING (lat, lon)
    WHERE qname IS NOT NULL AND vehicle_id IS NOT NULL
),
merged AS (
    SELECT nearest_hour, provider_id, qname, false AS is_new FROM hourly_sightings
    UNION ALL
    SELECT nearest_hour, provider_id, qname, true
    FROM older ANTI JOIN hourly_sightings USING (vehicle_id, nearest_hour)
)
SELECT nearest_hour::DATE AS service_date, provider_id, qname,
       count(*) FILTER (NOT is_new) AS kept_rows, count(*) FILTER (is_new) AS inserted_rows
FROM merged GROUP BY ALL
