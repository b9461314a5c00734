-- uses: fact_availability
WITH hours AS (
    SELECT provider_id, qnr, count(*) AS sightings,
           date_trunc('hour', last_updated + INTERVAL 30 MINUTE) AS nearest_hour
    FROM vehicle_log GROUP BY ALL
),
history AS (
    SELECT nearest_hour::DATE AS service_date, count(*) AS hours, sum(sightings) AS sightings
    FROM hours GROUP BY ALL
),
facts AS (
    SELECT nearest_hour::DATE AS service_date, count(*) AS facts, sum(no_of_vehicles) AS counted
    FROM fact_availability GROUP BY ALL
),
days AS (
    SELECT *, service_date < DATE '2024-12-23' AS is_expired
    FROM history FULL JOIN facts USING (service_date)
)
SELECT service_date,
       coalesce(if(is_expired, 0, sightings), 0)::BIGINT AS kept_rows,
       coalesce(if(is_expired, hours, 0), 0) AS summary_rows,
       coalesce(if(is_expired, sightings, 0), 0)::BIGINT AS expired_rows,
       coalesce(facts, 0) AS fact_rows,
       coalesce(counted, 0)::BIGINT AS vehicles
FROM days
