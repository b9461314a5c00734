-- Each record once per entry of its provider, with that entry's vehicle type.
-- uses: typed_records, provider_entries
SELECT t.* EXCLUDE (vehicle_type), p.vehicle_type
FROM typed_records AS t JOIN provider_entries AS p USING (provider_id)
