-- uses: weather_conditions
SELECT weather_id, description, main
FROM weather_conditions
WHERE condition_idx = 0 AND weather_id IS NOT NULL AND description IS NOT NULL AND main IS NOT NULL
