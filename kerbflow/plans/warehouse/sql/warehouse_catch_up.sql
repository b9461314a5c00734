-- uses: fact_availability, worded_observations
WITH observed AS (
    SELECT nearest_hour::DATE AS service_date, count(*) AS n FROM worded_observations GROUP BY ALL
)
SELECT service_date, count(nearest_hour) AS fact_rows,
       coalesce(sum(no_of_vehicles), 0)::BIGINT AS vehicles, n AS weather_rows, n AS time_rows
FROM observed LEFT JOIN fact_availability ON nearest_hour::DATE = service_date
GROUP BY service_date, n
