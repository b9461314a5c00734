-- uses: zone_vertices, zone_supply
WITH terms AS (
    SELECT feature_idx, part_idx, ring_idx,
           (lead(x) OVER ring - x) * (lead(y) OVER ring + y - 2 * first(y) OVER ring) / 2 AS term
    FROM zone_vertices
    WINDOW ring AS (PARTITION BY feature_idx, part_idx, ring_idx ORDER BY vertex_idx)
),
rings AS (
    SELECT feature_idx, if(ring_idx = 0, 1, -1) * abs(sum(term)) * 75.3 * 111.2 AS km2
    FROM terms GROUP BY feature_idx, part_idx, ring_idx
),
zones AS (
    SELECT qnr, first(qname ORDER BY feature_idx DESC) AS qname, coalesce(sum(km2), 0) AS area_km2
    FROM zone_features LEFT JOIN rings USING (feature_idx)
    WHERE epsg = 4326 AND qnr IS NOT NULL
    GROUP BY qnr
)
SELECT zones.*, coalesce(mean, 0) AS mean_vehicles,
       coalesce(mean, 0) / nullif(area_km2, 0) AS vehicles_per_km2
FROM zones LEFT JOIN (SELECT qnr, avg(supply) AS mean FROM zone_supply GROUP BY qnr) USING (qnr)
