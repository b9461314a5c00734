-- uses: weather_documents, weather_conditions
SELECT doc_id, condition_idx, make_timestamp(dt * 1000000) AS observed_at,
       try_cast(weather_id AS INTEGER) AS condition_code, main, description,
       temp, feels_like, pressure, humidity
FROM weather_documents JOIN weather_conditions USING (doc_id)
WHERE dt IS NOT NULL
