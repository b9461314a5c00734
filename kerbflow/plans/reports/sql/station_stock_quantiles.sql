-- Each percentile is the least stock that at least that share of the reports do not exceed.
-- uses: hourly_status
WITH ranked AS (
    SELECT qnr, hour(nearest_hour)::INTEGER AS hour, count(*) AS reports,
           list(number_vehicles_available ORDER BY number_vehicles_available) AS stocks
    FROM hourly_status JOIN (SELECT DISTINCT station_id, qnr FROM station_loc) USING (station_id)
    WHERE is_renting AND number_vehicles_available >= 0 AND qnr IS NOT NULL
    GROUP BY ALL
)
SELECT qnr, hour, reports, stocks[(reports + 9) // 10] AS p10, stocks[(reports + 1) // 2] AS p50,
       stocks[(9 * reports + 9) // 10] AS p90
FROM ranked
