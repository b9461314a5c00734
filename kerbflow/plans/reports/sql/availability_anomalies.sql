-- uses: zone_supply
WITH centred AS (
    SELECT *, median(supply) OVER (PARTITION BY qnr, hour(nearest_hour)) AS usual FROM zone_supply
)
SELECT *, median(abs(supply - usual)) OVER (PARTITION BY qnr, hour(nearest_hour)) AS spread,
       if(supply > usual, 'high', 'low') AS direction
FROM centred
QUALIFY abs(supply - usual) > 3 * greatest(spread, 0.5)
