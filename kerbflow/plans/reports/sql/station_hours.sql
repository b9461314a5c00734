-- Each station's hours with any report; the stock is null where it is unknown.
-- uses: hourly_status
SELECT station_id, nearest_hour, bool_or(is_renting) AS was_renting,
       max(number_vehicles_available) FILTER (is_renting AND number_vehicles_available >= 0)
           AS stock
FROM hourly_status GROUP BY ALL
