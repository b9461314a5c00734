-- uses: hourly_status, dim_provider
SELECT provider_id, nearest_hour, qnr AS location_id, count(*) AS reports,
       sum(coalesce(number_vehicles_available, 0))::BIGINT AS no_of_vehicles
FROM hourly_status
JOIN (SELECT DISTINCT station_id, provider_id, qnr FROM station_loc) USING (station_id)
WHERE is_renting AND qnr IS NOT NULL AND provider_id IN (SELECT provider_id FROM dim_provider)
GROUP BY ALL
