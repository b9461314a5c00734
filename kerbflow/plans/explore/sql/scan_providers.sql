-- uses: typed_records
SELECT doc_id, record_idx, provider_id, name, vehicle_type, operator, last_updated
FROM typed_records WHERE feed = 'providers'
