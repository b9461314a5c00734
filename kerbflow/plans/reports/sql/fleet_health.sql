-- uses: hourly_sightings
WITH dated AS (
    SELECT *, nearest_hour::DATE AS service_date,
           min(nearest_hour::DATE) OVER (PARTITION BY provider_id, vehicle_id) AS debut
    FROM (SELECT DISTINCT * FROM hourly_sightings)
)
SELECT provider_id, service_date, count(*) AS sightings, count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT vehicle_id) FILTER (service_date = debut) AS new_vehicles,
       count(*) FILTER (is_disabled) AS disabled, count(*) FILTER (is_reserved) AS reserved,
       avg(is_disabled::INTEGER) AS disabled_share
FROM dated GROUP BY ALL
