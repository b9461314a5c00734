-- uses: dim_provider
SELECT DISTINCT provider_id, station_id, s.name AS station_name, qnr AS location_id,
       p.name AS provider_name, vehicle_type
FROM station_loc AS s JOIN dim_provider AS p USING (provider_id)
