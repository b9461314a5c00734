-- uses: weather_observations
SELECT (SELECT coalesce(max(id), 0) FROM weather_log)
           + row_number() OVER (ORDER BY time_request, doc_id) AS id,
       * EXCLUDE (doc_id)
FROM weather_observations
