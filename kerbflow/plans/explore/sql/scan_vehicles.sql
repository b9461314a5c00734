-- uses: typed_records
SELECT doc_id, record_idx, bike_id, provider_id, lat, lon, is_disabled, is_reserved, last_updated
FROM typed_records WHERE feed = 'vehicles'
