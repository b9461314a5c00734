-- uses: zoned_facts
WITH placed AS (
    SELECT *, unnest(['zone', 'district', 'city']) AS level,
           (SELECT knr FROM zone_features WHERE qnr = location_id ORDER BY feature_idx DESC LIMIT 1)
               AS district
    FROM zoned_facts
)
SELECT nearest_hour::DATE AS service_date, level, if(level = 'city', NULL, district) AS knr,
       if(level = 'zone', location_id, NULL) AS qnr, sum(no_of_vehicles)::BIGINT AS vehicle_hours,
       count(DISTINCT provider_id) AS providers
FROM placed GROUP BY ALL
