-- Every landed weather reply; a field is null where it is missing or mistyped.
WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS reply FROM weather_feed)
SELECT doc_id, fetched_at, body, reply,
       coalesce(json_type(reply) = 'OBJECT', false) AS is_object,
       if(json_type(reply, 'dt') LIKE '%BIGINT', try_cast(reply ->> 'dt' AS BIGINT), NULL) AS dt,
       try_cast((reply -> '$.main.temp')::VARCHAR AS DOUBLE) AS temp,
       try_cast((reply -> '$.main.feels_like')::VARCHAR AS DOUBLE) AS feels_like,
       try_cast((reply -> '$.main.pressure')::VARCHAR AS DOUBLE) AS pressure,
       try_cast((reply -> '$.main.humidity')::VARCHAR AS DOUBLE) AS humidity,
       try_cast((reply -> '$.coord.lat')::VARCHAR AS DOUBLE) AS lat,
       try_cast((reply -> '$.coord.lon')::VARCHAR AS DOUBLE) AS lon,
       coalesce(json_type(reply, '$.weather[0].id') LIKE '%BIGINT', false) AS has_condition
FROM parsed
