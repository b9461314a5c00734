-- uses: weather_conditions
WITH counted AS (
    SELECT weather_id, description, main, count(*) AS n
    FROM (
        SELECT weather_id, description, main FROM weather_info
        UNION ALL SELECT weather_id, description, main FROM weather_conditions
    )
    WHERE weather_id IS NOT NULL AND description IS NOT NULL AND main IS NOT NULL
    GROUP BY ALL
)
SELECT weather_id, description, main, (sum(n) OVER code)::BIGINT AS mentions,
       count(*) OVER code AS wordings
FROM counted
WINDOW code AS (PARTITION BY weather_id)
QUALIFY row_number() OVER (PARTITION BY weather_id ORDER BY n DESC, description, main) = 1
