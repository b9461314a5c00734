-- uses: scan_station_status, scan_station_information
SELECT s.doc_id, s.record_idx, s.station_id, num_bikes_available,
       s.last_updated + INTERVAL 1 HOUR AS last_updated,
       i.last_updated + INTERVAL 1 HOUR AS listed_at, name, lat, lon
FROM scan_station_status AS s
LEFT JOIN scan_station_information AS i
    ON i.station_id = s.station_id AND i.last_updated <= s.last_updated
QUALIFY row_number() OVER (
    PARTITION BY s.doc_id, s.record_idx ORDER BY i.last_updated DESC, name, lat, lon) = 1
