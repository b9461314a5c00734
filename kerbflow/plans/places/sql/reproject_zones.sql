-- uses: zone_vertices
SELECT feature_idx, part_idx, ring_idx, vertex_idx,
       if(epsg = 4326, x, (2.6779094 + 4.728982 * e + 0.791484 * e * n + 0.1306 * e * n ^ 2
                           - 0.0436 * e ^ 3) * 100 / 36) AS lon,
       if(epsg = 4326, y, (16.9023892 + 3.238272 * n - 0.270978 * e ^ 2 - 0.002528 * n ^ 2
                           - 0.0447 * e ^ 2 * n - 0.0140 * n ^ 3) * 100 / 36) AS lat
FROM (SELECT *, (x - 2600000) / 1000000 AS e, (y - 1200000) / 1000000 AS n FROM zone_vertices)
WHERE epsg IN (4326, 2056)
