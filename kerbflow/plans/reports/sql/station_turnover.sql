-- uses: station_hours
SELECT s.station_id, s.nearest_hour::DATE AS service_date, count(*) AS compared_hours,
       sum(greatest(earlier.stock - s.stock, 0))::BIGINT AS pickups,
       sum(greatest(s.stock - earlier.stock, 0))::BIGINT AS dropoffs
FROM station_hours AS s
JOIN station_hours AS earlier
    ON earlier.station_id = s.station_id AND earlier.nearest_hour = s.nearest_hour - INTERVAL 1 HOUR
WHERE s.stock IS NOT NULL AND earlier.stock IS NOT NULL
GROUP BY ALL
