SELECT zoom, floor((lon + 180) / 360 * 2 ^ zoom)::INTEGER AS tile_x,
       floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * 2 ^ zoom)::INTEGER
           AS tile_y,
       provider_id, count(*) AS sightings, count(DISTINCT vehicle_id) AS vehicles
FROM (SELECT *, unnest([13, 15, 17]) AS zoom FROM vehicle_log WHERE NOT is_disabled)
GROUP BY ALL
