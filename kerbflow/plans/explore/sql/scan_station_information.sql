-- uses: typed_records
SELECT doc_id, record_idx, station_id, name, provider_id, lat, lon, last_updated
FROM typed_records WHERE feed = 'information'
