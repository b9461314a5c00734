-- uses: scan_station_information
WITH states AS (
    SELECT station_id, name, provider_id, lat, lon, last_updated + INTERVAL 1 HOUR AS valid_from
    FROM scan_station_information WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, last_updated ORDER BY name, provider_id, lat, lon) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY (name, provider_id, lat, lon) IS DISTINCT FROM
        lag((name, provider_id, lat, lon)) OVER (PARTITION BY station_id ORDER BY valid_from)
)
SELECT station_id, (row_number() OVER in_time)::INTEGER AS version, name, provider_id, lat, lon,
       valid_from, lead(valid_from) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY station_id ORDER BY valid_from)
