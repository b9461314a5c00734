-- uses: zone_polygons
SELECT qname, qnr, kname, knr, polygon FROM zone_polygons WHERE epsg = 4326
