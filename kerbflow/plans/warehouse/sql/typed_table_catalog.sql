-- Each table's columns are read off its row type, and its nulls are counted in its rows as JSON.
-- uses: fact_availability, dim_weather, dim_time, dim_location, dim_provider
WITH stored(layer, table_name, row_type, held) AS (
    SELECT 'lake', 'vehicle_log', typeof(first(t)), list(to_json(t)) FROM vehicle_log t
    UNION ALL SELECT 'lake', 'station_status', typeof(first(t)), list(to_json(t))
    FROM station_status t
    UNION ALL SELECT 'lake', 'station_loc', typeof(first(t)), list(to_json(t)) FROM station_loc t
    UNION ALL SELECT 'lake', 'providers', typeof(first(t)), list(to_json(t)) FROM providers t
    UNION ALL SELECT 'lake', 'weather_log', typeof(first(t)), list(to_json(t)) FROM weather_log t
    UNION ALL SELECT 'lake', 'weather_info', typeof(first(t)), list(to_json(t))
    FROM weather_info t
    UNION ALL SELECT 'warehouse', 'fact', typeof(first(t)), list(to_json(t))
    FROM fact_availability t
    UNION ALL SELECT 'warehouse', 'weather', typeof(first(t)), list(to_json(t))
    FROM dim_weather t
    UNION ALL SELECT 'warehouse', 'time', typeof(first(t)), list(to_json(t)) FROM dim_time t
    UNION ALL SELECT 'warehouse', 'location', typeof(first(t)), list(to_json(t))
    FROM dim_location t
    UNION ALL SELECT 'warehouse', 'provider', typeof(first(t)), list(to_json(t))
    FROM dim_provider t
),
listed AS (SELECT *, string_split(replace(row_type[8:-2], '"', ''), ', ') AS fields FROM stored),
named AS (
    SELECT layer, table_name, coalesce(held, []) AS held,
           string_split(unnest(fields), ' ') AS field, generate_subscripts(fields, 1) AS place
    FROM listed
)
SELECT layer, table_name, field[1] AS column_name, place::INTEGER AS position,
       CASE field[2]
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'INTEGER' THEN 'int'
           WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           WHEN 'DOUBLE[][][][]' THEN 'array<array<array<array<double>>>>'
           ELSE lower(field[2])
       END AS data_type,
       len(held) AS row_count,
       len([r FOR r IN held IF json_type(r, '$.' || field[1]) = 'NULL']) AS null_count
FROM named
