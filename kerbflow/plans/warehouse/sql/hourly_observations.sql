-- The weather log with each row's hour, and its temperatures as numbers.
SELECT *, date_trunc('hour', time_request + INTERVAL 30 MINUTE) AS nearest_hour,
       if(isfinite(try_cast(temperature AS DOUBLE)), try_cast(temperature AS DOUBLE), NULL)
           AS degrees,
       if(isfinite(try_cast(temp_fees_like AS DOUBLE)), try_cast(temp_fees_like AS DOUBLE), NULL)
           AS felt_degrees
FROM weather_log
