-- One sighting per vehicle and poll; metres is null unless the one before is recent enough.
-- uses: hourly_sightings
WITH kept AS (
    SELECT * FROM hourly_sightings WHERE vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, last_updated ORDER BY lat, lon, qnr) = 1
),
paired AS (
    SELECT *, lag(last_updated) OVER w AS from_time, lag(lat) OVER w AS from_lat,
           lag(lon) OVER w AS from_lon, lag(qnr) OVER w AS from_qnr
    FROM kept WINDOW w AS (PARTITION BY vehicle_id ORDER BY last_updated)
)
SELECT *,
       CASE WHEN last_updated <= from_time + INTERVAL 3 HOUR THEN
           2 * 6371000 * asin(sqrt(sin(radians(lat - from_lat) / 2) ^ 2 + cos(radians(from_lat))
               * cos(radians(lat)) * sin(radians(lon - from_lon) / 2) ^ 2))
       END AS metres
FROM paired
