-- uses: station_hours
WITH runs AS (
    SELECT *, nearest_hour
               - to_hours(row_number() OVER (PARTITION BY station_id ORDER BY nearest_hour)) AS run
    FROM station_hours WHERE stock = 0
)
SELECT station_id, min(nearest_hour) AS first_hour, max(nearest_hour) AS last_hour,
       count(*) AS hours
FROM runs GROUP BY station_id, run HAVING count(*) >= 3
