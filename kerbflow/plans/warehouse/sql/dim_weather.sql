-- uses: worded_observations
SELECT id AS weather_id, description, main, degrees AS temperature, felt_degrees AS temp_feels_like
FROM worded_observations
