-- uses: typed_records
SELECT provider_id, name, vehicle_type, operator FROM typed_records WHERE feed = 'providers'
