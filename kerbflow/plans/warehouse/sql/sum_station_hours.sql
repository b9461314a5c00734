-- uses: hourly_status
SELECT station_id, nearest_hour, count(*) AS reports,
       sum(number_vehicles_available)::BIGINT AS no_of_vehicles
FROM hourly_status WHERE is_renting GROUP BY ALL
