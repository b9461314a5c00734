-- Each element of each weather reply's array of conditions.
-- uses: weather_documents
WITH listed AS (SELECT doc_id, json_extract(reply, '$.weather[*]') AS list FROM weather_documents),
elements AS (SELECT doc_id, generate_subscripts(list, 1) AS place, unnest(list) AS c FROM listed)
SELECT doc_id, (place - 1)::INTEGER AS condition_idx,
       if(json_type(c, 'id') LIKE '%BIGINT', c ->> 'id', NULL) AS weather_id,
       if(json_type(c, 'description') = 'VARCHAR', c ->> 'description', NULL) AS description,
       if(json_type(c, 'main') = 'VARCHAR', c ->> 'main', NULL) AS main
FROM elements
