-- uses: worded_observations
SELECT nearest_hour, dayname(nearest_hour) AS weekday, week(nearest_hour)::INTEGER AS week,
       hour(nearest_hour)::INTEGER AS hour, day(nearest_hour)::INTEGER AS day,
       month(nearest_hour)::INTEGER AS month, (year(nearest_hour) % 100)::INTEGER AS year
FROM worded_observations
