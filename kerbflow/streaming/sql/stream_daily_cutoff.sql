-- uses: typed_records
SELECT provider_id, nearest_hour,
       count(*) FILTER (fetched_at < nearest_hour::DATE + 1) AS no_of_vehicles,
       count(*) FILTER (fetched_at >= nearest_hour::DATE + 1) AS late_vehicles
FROM (
    SELECT *, date_trunc('hour', last_updated + INTERVAL 90 MINUTE) AS nearest_hour
    FROM typed_records
)
WHERE feed = 'vehicles' AND NOT is_disabled AND provider_id IS NOT NULL AND in_box
GROUP BY provider_id, nearest_hour
