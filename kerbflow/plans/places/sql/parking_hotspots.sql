WITH RECURSIVE counted AS (
    SELECT floor(lon * 1024)::BIGINT AS x, floor(lat * 2048)::BIGINT AS y, count(*) AS n,
           sum(lat) AS lats, sum(lon) AS lons
    FROM vehicle_log WHERE NOT is_disabled GROUP BY ALL
),
dense AS (SELECT * FROM counted QUALIFY n * count(*) OVER () >= 3 * sum(n) OVER ()),
reached AS (
    SELECT x, y, x AS to_x, y AS to_y FROM dense
    UNION
    SELECT r.x, r.y, d.x, d.y
    FROM reached AS r
    JOIN dense AS d ON d.x BETWEEN to_x - 1 AND to_x + 1 AND d.y BETWEEN to_y - 1 AND to_y + 1
),
named AS (SELECT x, y, min([to_x, to_y]) AS least_cell FROM reached GROUP BY ALL)
SELECT least_cell[1] AS cell_x, least_cell[2] AS cell_y, count(*) AS cells,
       sum(n)::BIGINT AS sightings, sum(lats) / sum(n) AS lat, sum(lons) / sum(n) AS lon
FROM named JOIN dense USING (x, y)
GROUP BY ALL
