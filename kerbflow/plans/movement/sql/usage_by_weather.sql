-- uses: vehicle_steps, worded_observations
WITH kinds AS (
    SELECT nearest_hour, first(main ORDER BY id DESC, main) AS kind
    FROM worded_observations GROUP BY ALL
)
SELECT coalesce(kind, 'unknown') AS main, hour(nearest_hour)::INTEGER AS hour, count(*) AS pairs,
       count(*) FILTER (metres >= 100) AS moves, avg((metres >= 100)::INTEGER) AS move_rate
FROM vehicle_steps LEFT JOIN kinds USING (nearest_hour)
WHERE metres IS NOT NULL
GROUP BY ALL
