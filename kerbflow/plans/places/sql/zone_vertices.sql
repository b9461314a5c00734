-- Every vertex of every feature, in its own coordinate system.
-- uses: zone_polygons
WITH parts AS (
    SELECT feature_idx, epsg, generate_subscripts(polygon, 1) - 1 AS p, unnest(polygon) AS part
    FROM zone_polygons
),
rings AS (
    SELECT feature_idx, epsg, p, generate_subscripts(part, 1) - 1 AS r, unnest(part) AS ring
    FROM parts
),
points AS (
    SELECT feature_idx, epsg, p, r, generate_subscripts(ring, 1) - 1 AS v, unnest(ring) AS xy
    FROM rings
)
SELECT feature_idx, epsg, p::INTEGER AS part_idx, r::INTEGER AS ring_idx, v::INTEGER AS vertex_idx,
       xy[1] AS x, xy[2] AS y
FROM points
