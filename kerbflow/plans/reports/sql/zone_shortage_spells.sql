-- uses: zone_supply
WITH short AS (
    SELECT * FROM zone_supply
    WINDOW whole AS (PARTITION BY qnr)
    QUALIFY 4 * supply * count(*) OVER whole < 3 * sum(supply) OVER whole
),
runs AS (
    SELECT *, nearest_hour - to_hours(row_number() OVER (PARTITION BY qnr ORDER BY nearest_hour))
               AS run
    FROM short
)
SELECT qnr, min(nearest_hour) AS first_hour, max(nearest_hour) AS last_hour, count(*) AS hours,
       min(supply) AS min_supply
FROM runs GROUP BY qnr, run HAVING count(*) >= 3
