-- uses: zone_supply
SELECT s.*,
       avg(s.supply) OVER (PARTITION BY s.qnr ORDER BY s.nearest_hour
           RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW) AS mean_24h,
       earlier.supply AS supply_week_before
FROM zone_supply AS s
LEFT JOIN zone_supply AS earlier
    ON earlier.qnr = s.qnr AND earlier.nearest_hour = s.nearest_hour - INTERVAL 168 HOUR
