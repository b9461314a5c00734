-- uses: zoned_facts
WITH weekly AS (
    SELECT date_trunc('week', nearest_hour)::DATE AS week_start, location_id, provider_id,
           sum(no_of_vehicles)::BIGINT AS vehicle_hours
    FROM zoned_facts GROUP BY ALL
)
SELECT *,
       if(sum(vehicle_hours) OVER market > 0, vehicle_hours / sum(vehicle_hours) OVER market, NULL)
           AS share,
       (rank() OVER (market ORDER BY vehicle_hours DESC))::INTEGER AS provider_rank
FROM weekly
WINDOW market AS (PARTITION BY week_start, location_id)
