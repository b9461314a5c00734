-- uses: zoned_listings, newest_records
WITH sides AS (
    SELECT false AS is_new, * FROM station_loc
    UNION ALL
    SELECT true, * EXCLUDE (doc_id) FROM zoned_listings
    WHERE doc_id IN (SELECT doc_id FROM newest_records WHERE feed = 'information')
),
chosen AS (
    SELECT is_new, station_id, struct_pack(name, provider_id, lat, lon, qname, qnr) AS state
    FROM sides WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY is_new, station_id ORDER BY name, provider_id, lat, lon, qname, qnr) = 1
)
SELECT station_id, unnest(coalesce(listed.state, stored.state)),
       CASE WHEN stored.is_new IS NULL THEN 'inserted'
            WHEN listed.is_new IS NULL THEN 'absent'
            WHEN listed.state IS NOT DISTINCT FROM stored.state THEN 'unchanged'
            ELSE 'updated'
       END AS action
FROM (SELECT * FROM chosen WHERE is_new) AS listed
FULL JOIN (SELECT * FROM chosen WHERE NOT is_new) AS stored USING (station_id)
