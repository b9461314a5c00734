-- uses: station_positions
WITH RECURSIVE links AS (
    SELECT a.station_id, b.station_id AS neighbour
    FROM station_positions AS a
    JOIN station_positions AS b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE 2 * 6371000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat))
        * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2)) <= 100
),
reached AS (
    SELECT station_id, neighbour FROM links
    UNION
    SELECT r.station_id, l.neighbour FROM reached AS r JOIN links AS l ON l.station_id = r.neighbour
)
SELECT station_id, min(neighbour) AS hub_id, count(*) AS hub_size FROM reached GROUP BY ALL
