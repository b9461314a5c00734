-- uses: fact_availability, hourly_sightings, station_hours, hourly_observations
WITH seen AS (
    SELECT nearest_hour AS h FROM hourly_sightings
    UNION SELECT nearest_hour FROM station_hours
    UNION SELECT nearest_hour FROM hourly_observations
),
measured AS (
    SELECT h AS nearest_hour,
           (SELECT count(*) FROM hourly_observations AS o WHERE o.nearest_hour = h) AS weather_rows,
           (SELECT coalesce(sum(no_of_vehicles), 0)::BIGINT FROM fact_availability AS f
            WHERE f.nearest_hour = h) AS fact_vehicles,
           (SELECT count(DISTINCT vehicle_id) FROM hourly_sightings AS v
            WHERE v.nearest_hour = h AND NOT is_disabled) AS free_vehicles,
           (SELECT coalesce(sum(stock), 0)::BIGINT FROM station_hours AS s
            WHERE s.nearest_hour = h AND station_id IN (SELECT station_id FROM station_loc))
               AS station_vehicles
    FROM seen
)
SELECT *, fact_vehicles - free_vehicles - station_vehicles AS excess FROM measured
