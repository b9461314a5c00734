-- uses: vehicle_steps
WITH numbered AS (
    SELECT *, sum(if(metres < 100, 0, 1)) OVER (PARTITION BY vehicle_id ORDER BY last_updated)
               AS stay
    FROM vehicle_steps
)
SELECT vehicle_id, min(last_updated) AS first_seen, max(last_updated) AS last_seen,
       count(*) AS sightings, first(lat ORDER BY last_updated) AS lat,
       first(lon ORDER BY last_updated) AS lon, first(qnr ORDER BY last_updated) AS qnr
FROM numbered
GROUP BY vehicle_id, stay
HAVING last_seen >= first_seen + INTERVAL 24 HOUR
