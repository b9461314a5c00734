-- uses: station_hours, station_positions, hourly_sightings
WITH stranded AS (
    SELECT * FROM station_hours JOIN station_positions USING (station_id) WHERE stock = 0
),
walks AS (
    SELECT station_id, nearest_hour, provider_id,
           2 * 6371000 * asin(sqrt(sin(radians(v.lat - s.lat) / 2) ^ 2 + cos(radians(s.lat))
               * cos(radians(v.lat)) * sin(radians(v.lon - s.lon) / 2) ^ 2)) AS metres
    FROM stranded AS s JOIN hourly_sightings AS v USING (nearest_hour)
    WHERE NOT is_disabled AND NOT is_reserved
),
shortest AS (
    SELECT * FROM walks WHERE metres <= 500
    QUALIFY row_number() OVER (
        PARTITION BY station_id, nearest_hour ORDER BY metres, provider_id) = 1
)
SELECT station_id, nearest_hour, provider_id, metres
FROM stranded LEFT JOIN shortest USING (station_id, nearest_hour)
