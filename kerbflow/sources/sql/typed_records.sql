-- The fields of all feeds' records, null where missing or mistyped, and the city box test.
-- uses: untyped_records
SELECT feed, doc_id, fetched_at, last_updated, record_idx,
       if(json_type(r, 'bike_id') = 'VARCHAR', r ->> 'bike_id', NULL) AS bike_id,
       if(json_type(r, 'station_id') = 'VARCHAR', r ->> 'station_id', NULL) AS station_id,
       if(json_type(r, 'provider_id') = 'VARCHAR', r ->> 'provider_id', NULL) AS provider_id,
       if(json_type(r, 'name') = 'VARCHAR', r ->> 'name', NULL) AS name,
       if(json_type(r, 'vehicle_type') = 'VARCHAR', r ->> 'vehicle_type', NULL) AS vehicle_type,
       if(json_type(r, 'operator') = 'VARCHAR', r ->> 'operator', NULL) AS operator,
       if(json_type(r, 'lat') != 'VARCHAR', try_cast(r ->> 'lat' AS DOUBLE), NULL) AS lat,
       if(json_type(r, 'lon') != 'VARCHAR', try_cast(r ->> 'lon' AS DOUBLE), NULL) AS lon,
       if(json_type(r, 'is_disabled') = 'BOOLEAN', r ->> 'is_disabled', NULL)::BOOL AS is_disabled,
       if(json_type(r, 'is_reserved') = 'BOOLEAN', r ->> 'is_reserved', NULL)::BOOL AS is_reserved,
       if(json_type(r, 'is_renting') = 'BOOLEAN', r ->> 'is_renting', NULL)::BOOL AS is_renting,
       if(json_type(r, 'is_installed') = 'BOOLEAN', r ->> 'is_installed', NULL)::BOOL
           AS is_installed,
       if(json_type(r, 'is_returning') = 'BOOLEAN', r ->> 'is_returning', NULL)::BOOL
           AS is_returning,
       if(json_type(r, 'num_bikes_available') LIKE '%BIGINT',
          try_cast(r ->> 'num_bikes_available' AS INTEGER), NULL) AS num_bikes_available,
       lat > 47.31460345103779e0 AND lat < 47.43742324709611e0
           AND lon > 8.440539921109622e0 AND lon < 8.634235720318037e0 AS in_box
FROM untyped_records
