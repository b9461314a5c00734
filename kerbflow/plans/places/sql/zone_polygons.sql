-- The boundary features, each with its geometry as parts, rings and vertices.
SELECT *,
       CASE WHEN json_valid(geometry) THEN
           CASE geometry ->> 'type'
               WHEN 'Polygon' THEN [(geometry -> 'coordinates')::DOUBLE[][][]]
               WHEN 'MultiPolygon' THEN (geometry -> 'coordinates')::DOUBLE[][][][]
           END
       END AS polygon
FROM zone_features
