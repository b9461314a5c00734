-- uses: lattice_points, position_zones, hourly_sightings, hourly_status, station_positions
WITH points AS (
    SELECT * FROM lattice_points JOIN position_zones USING (lat, lon) WHERE qnr IS NOT NULL
),
offers AS (
    SELECT nearest_hour, lat, lon, true AS is_vehicle
    FROM hourly_sightings WHERE NOT is_disabled AND NOT is_reserved
    UNION
    SELECT nearest_hour, lat, lon, false
    FROM hourly_status JOIN station_positions USING (station_id)
    WHERE is_renting AND number_vehicles_available > 0
),
walks AS (
    SELECT o.lat, o.lon, qnr, (p.lat, p.lon) AS point
    FROM (SELECT DISTINCT lat, lon FROM offers) AS o
    JOIN points AS p ON p.lat BETWEEN o.lat - 0.003 AND o.lat + 0.003
    WHERE 2 * 6371000 * asin(sqrt(sin(radians(p.lat - o.lat) / 2) ^ 2 + cos(radians(o.lat))
        * cos(radians(p.lat)) * sin(radians(p.lon - o.lon) / 2) ^ 2)) <= 300
),
counts AS (
    SELECT qnr, nearest_hour, count(DISTINCT point) FILTER (is_vehicle) AS by_vehicle,
           count(DISTINCT point) FILTER (NOT is_vehicle) AS by_station,
           count(DISTINCT point) AS by_either
    FROM offers JOIN walks USING (lat, lon) GROUP BY ALL
)
SELECT qnr, nearest_hour, points, coalesce(by_vehicle, 0) AS by_vehicle,
       coalesce(by_station, 0) AS by_station, coalesce(by_either, 0) AS covered,
       covered / points AS share
FROM (SELECT qnr, count(*) AS points FROM points GROUP BY qnr)
CROSS JOIN (SELECT nearest_hour FROM hourly_sightings UNION SELECT nearest_hour FROM hourly_status)
LEFT JOIN counts USING (qnr, nearest_hour)
