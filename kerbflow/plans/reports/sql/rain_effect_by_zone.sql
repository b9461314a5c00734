-- uses: zone_supply, hourly_wetness
SELECT qnr, count(*) FILTER (wet) AS wet_hours, count(*) FILTER (NOT wet) AS dry_hours,
       avg(supply) FILTER (wet) AS mean_wet, avg(supply) FILTER (NOT wet) AS mean_dry,
       mean_wet / nullif(mean_dry, 0) AS ratio
FROM zone_supply LEFT JOIN hourly_wetness USING (nearest_hour)
GROUP BY qnr
