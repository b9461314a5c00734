-- Each status record once per entry of its provider and entry of its station inside the box.
-- uses: provided_records, newest_records
SELECT r.* EXCLUDE (lat, lon), s.lat, s.lon
FROM provided_records AS r
JOIN (
    SELECT DISTINCT station_id, name, lat, lon, provider_id
    FROM newest_records WHERE feed = 'information' AND in_box
) AS s USING (station_id)
WHERE feed = 'status'
