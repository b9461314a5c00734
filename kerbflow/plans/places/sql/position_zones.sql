-- The zone of every position in the feeds, the older log and the lattice, by casting a ray east.
-- uses: zone_vertices, typed_records, lattice_points
WITH positions AS (
    SELECT lat, lon FROM legacy_log
    UNION SELECT lat, lon FROM typed_records
    UNION SELECT lat, lon FROM lattice_points
),
edges AS (
    SELECT feature_idx, part_idx, ring_idx, x AS x1, y AS y1,
           lead(x) OVER ring AS x2, lead(y) OVER ring AS y2
    FROM zone_vertices
    WHERE epsg = 4326
    WINDOW ring AS (PARTITION BY feature_idx, part_idx, ring_idx ORDER BY vertex_idx)
    QUALIFY x2 IS NOT NULL
),
sides AS (
    SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS side
    FROM positions JOIN edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
),
rings AS (
    SELECT lat, lon, feature_idx, part_idx, ring_idx,
           bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_border,
           count(*) FILTER ((y1 > lat) != (y2 > lat) AND (side > 0) = (y2 > y1)) % 2 = 1 AS inside
    FROM sides GROUP BY ALL
),
parts AS (
    SELECT lat, lon, feature_idx, part_idx, bool_or(on_border) AS on_border,
           bool_or(inside AND ring_idx = 0) AND NOT bool_or(inside AND ring_idx > 0) AS inside
    FROM rings GROUP BY ALL
),
containing AS (
    SELECT lat, lon, feature_idx FROM parts
    GROUP BY ALL HAVING bool_or(inside) AND NOT bool_or(on_border)
)
SELECT lat, lon, feature_idx, qname, qnr
FROM (SELECT lat, lon, max(feature_idx) AS feature_idx FROM containing GROUP BY ALL)
JOIN zone_features USING (feature_idx)
