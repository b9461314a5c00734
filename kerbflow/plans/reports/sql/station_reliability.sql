-- uses: station_hours
SELECT station_id, count(*) AS reported_hours, count(*) FILTER (was_renting) AS renting_hours,
       count(*) FILTER (stock = 0) AS empty_hours, avg(stock) AS mean_stock,
       count(*) FILTER (stock > 0) / count(*) AS service_level
FROM station_hours GROUP BY ALL
