-- uses: hourly_observations
SELECT nearest_hour, arg_max(degrees, id) AS degrees
FROM hourly_observations WHERE degrees IS NOT NULL GROUP BY ALL
