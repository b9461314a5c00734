-- uses: lake_station_status
SELECT * FROM lake_station_status
