-- uses: mobility_documents, weather_documents
WITH checked AS (
    SELECT source, doc_id, fetched_at, body, is_object, polled,
           records IS NOT NULL AS has_records, true AS has_measures
    FROM mobility_documents
    UNION ALL
    SELECT 'weather_feed', doc_id, fetched_at, body, is_object, dt,
           has_condition, temp + feels_like + lat + lon IS NOT NULL
    FROM weather_documents
)
SELECT source, doc_id, fetched_at,
       CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
            WHEN NOT is_object THEN 'not_json'
            WHEN polled IS NULL THEN 'no_time'
            WHEN NOT has_records THEN 'no_records'
            WHEN NOT has_measures THEN 'no_measure'
       END AS reason
FROM checked
WHERE reason IS NOT NULL
