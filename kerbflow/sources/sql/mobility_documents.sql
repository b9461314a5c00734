-- Every landed mobility reply; polled and records are null where the body does not supply them.
WITH landed AS (
    SELECT 'vehicle_feed' AS source, 'vehicles' AS feed, '$.data.bikes' AS path,
           doc_id, fetched_at, body
    FROM vehicle_feed
    UNION ALL
    SELECT 'provider_feed', 'providers', '$.data.providers', doc_id, fetched_at, body
    FROM provider_feed
    UNION ALL
    SELECT 'station_feed', feed, '$.data.stations', doc_id, fetched_at, body
    FROM station_feed
),
parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS reply FROM landed)
SELECT source, feed, doc_id, fetched_at, body,
       coalesce(json_type(reply) = 'OBJECT', false) AS is_object,
       CASE WHEN json_type(reply, '$.last_updated') LIKE '%BIGINT'
            THEN try_cast(reply ->> 'last_updated' AS BIGINT) END AS polled,
       CASE WHEN json_type(reply, path) = 'ARRAY'
            THEN json_extract(json_extract(reply, path), '$[*]') END AS records
FROM parsed
