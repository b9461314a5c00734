-- uses: newest_records
SELECT DISTINCT provider_id, name, vehicle_type, operator
FROM newest_records WHERE feed = 'providers'
