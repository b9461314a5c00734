-- uses: vehicle_steps
SELECT from_qnr, qnr AS to_qnr, count(*) AS moves, count(DISTINCT vehicle_id) AS vehicles,
       avg(metres) AS mean_metres
FROM vehicle_steps
WHERE metres >= 100 AND from_qnr IS NOT NULL AND qnr IS NOT NULL
GROUP BY ALL
