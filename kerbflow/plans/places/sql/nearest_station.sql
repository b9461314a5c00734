WITH spots AS (SELECT lat, lon, count(*) AS sightings FROM vehicle_log GROUP BY ALL),
walks AS (
    SELECT p.lat, p.lon, station_id,
           2 * 6371000 * asin(sqrt(sin(radians(s.lat - p.lat) / 2) ^ 2 + cos(radians(p.lat))
               * cos(radians(s.lat)) * sin(radians(s.lon - p.lon) / 2) ^ 2)) AS metres
    FROM spots AS p JOIN station_loc AS s ON s.lat BETWEEN p.lat - 0.005 AND p.lat + 0.005
    WHERE station_id IS NOT NULL
),
shortest AS (
    SELECT * FROM walks WHERE metres <= 500
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY metres, station_id) = 1
)
SELECT lat, lon, sightings, station_id, metres FROM spots LEFT JOIN shortest USING (lat, lon)
