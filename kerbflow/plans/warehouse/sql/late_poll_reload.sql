-- uses: facts_from_feeds
SELECT nearest_hour,
       count(*) FILTER (NOT with_late) AS rows_before,
       count(*) FILTER (with_late) AS rows_after,
       sum(if(with_late, 0, no_of_vehicles))::BIGINT AS vehicles_before,
       sum(if(with_late, no_of_vehicles, 0))::BIGINT AS vehicles_after
FROM facts_from_feeds
GROUP BY ALL
