-- uses: typed_records
SELECT doc_id, record_idx, station_id, provider_id, is_installed, is_renting, is_returning,
       num_bikes_available, last_updated
FROM typed_records WHERE feed = 'status'
