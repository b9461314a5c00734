-- uses: zoned_facts
WITH grid AS (
    SELECT location_id,
           unnest((SELECT list(DISTINCT nearest_hour) FROM zoned_facts)) AS nearest_hour
    FROM (SELECT DISTINCT location_id FROM zoned_facts)
),
totals AS (
    SELECT location_id, nearest_hour, coalesce(sum(no_of_vehicles), 0)::BIGINT AS total
    FROM grid LEFT JOIN zoned_facts USING (location_id, nearest_hour) GROUP BY ALL
)
SELECT location_id, dayname(nearest_hour) AS weekday, hour(nearest_hour)::INTEGER AS hour,
       count(*) AS hours, avg(total) AS mean_vehicles, min(total) AS min_vehicles,
       max(total) AS max_vehicles
FROM totals GROUP BY ALL
