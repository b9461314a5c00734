-- uses: zone_polygons, zone_vertices
WITH outlines AS (
    SELECT feature_idx, count(DISTINCT (part_idx, ring_idx))::INTEGER AS rings,
           count(*)::INTEGER AS vertices,
           min(x) AS min_lon, min(y) AS min_lat, max(x) AS max_lon, max(y) AS max_lat
    FROM zone_vertices GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY feature_idx) - 1)::INTEGER AS file_idx, qname, qnr, kname, knr,
       CASE WHEN polygon IS NOT NULL THEN geometry ->> 'type' END AS geometry_type,
       rings, vertices, min_lon, min_lat, max_lon, max_lat
FROM zone_polygons LEFT JOIN outlines USING (feature_idx)
WHERE epsg = 4326
