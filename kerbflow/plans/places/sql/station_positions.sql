-- The least stored position of each station.
SELECT station_id, lat, lon FROM station_loc WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY lat, lon) = 1
