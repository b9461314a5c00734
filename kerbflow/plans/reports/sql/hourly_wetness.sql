-- uses: worded_observations
SELECT nearest_hour, bool_or(main IN ('Rain', 'Drizzle', 'Thunderstorm', 'Snow')) AS wet
FROM worded_observations GROUP BY ALL
