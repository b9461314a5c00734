-- The points inside the city box on which the coverage of zones is measured.
SELECT (j + 0.5e0) / 1024 AS lat, (i + 0.5e0) / 512 AS lon
FROM range(47 * 1024, 48 * 1024) AS norths(j), range(8 * 512, 9 * 512) AS easts(i)
WHERE lat > 47.31460345103779e0 AND lat < 47.43742324709611e0
  AND lon > 8.440539921109622e0 AND lon < 8.634235720318037e0
