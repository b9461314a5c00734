-- uses: hourly_observations
SELECT *
FROM hourly_observations LEFT JOIN (SELECT DISTINCT * FROM weather_info) USING (weather_id)
