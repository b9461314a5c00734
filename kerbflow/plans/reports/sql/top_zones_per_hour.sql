-- uses: zone_supply
SELECT nearest_hour,
       (row_number() OVER (PARTITION BY nearest_hour ORDER BY supply DESC, qnr))::INTEGER
           AS zone_rank,
       qnr, supply AS vehicles, supply / sum(supply) OVER (PARTITION BY nearest_hour) AS share
FROM zone_supply WHERE supply > 0
QUALIFY zone_rank <= 5
