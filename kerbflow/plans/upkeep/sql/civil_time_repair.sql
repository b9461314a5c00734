-- Summer time runs from 01:00 UTC on the last Sunday of March to the same on October's.
WITH counted AS (
    SELECT provider_id, date_trunc('hour', last_updated - INTERVAL 90 MINUTE) AS utc_hour,
           count(*) AS no_of_vehicles
    FROM legacy_log WHERE NOT is_disabled GROUP BY ALL
),
shifted AS (
    SELECT *, make_date(year(utc_hour), 3, 31) AS march,
           make_date(year(utc_hour), 10, 31) AS october,
           if(utc_hour >= march - dayofweek(march)::INTEGER + INTERVAL 1 HOUR
              AND utc_hour < october - dayofweek(october)::INTEGER + INTERVAL 1 HOUR, 2, 1)
               AS offset_hours
    FROM counted
)
SELECT provider_id, utc_hour, utc_hour + to_hours(offset_hours) AS civil_hour, offset_hours,
       no_of_vehicles
FROM shifted
