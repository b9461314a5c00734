-- The replies that make an observation, with their measures as text and the lake's time.
-- uses: weather_documents
SELECT doc_id,
       reply ->> '$.main.temp' AS temperature,
       reply ->> '$.weather[0].id' AS weather_id,
       reply ->> '$.coord.lat' AS lat,
       reply ->> '$.coord.lon' AS lon,
       reply ->> '$.main.feels_like' AS temp_fees_like,
       make_timestamp(dt * 1000000) + INTERVAL 1 HOUR AS time_request
FROM weather_documents AS w
WHERE dt IS NOT NULL AND has_condition AND temp + feels_like + w.lat + w.lon IS NOT NULL
