-- uses: mobility_documents
SELECT feed, make_timestamp(polled * 1000000) AS last_updated, count(*) AS documents,
       count(*) - count(DISTINCT body) AS repeats, sum(len(records))::BIGINT AS records,
       min(delay) AS min_delay, max(delay) AS max_delay,
       count(*) FILTER (delay > 7200) AS late_documents
FROM (SELECT *, floor(epoch(fetched_at))::BIGINT - polled AS delay FROM mobility_documents)
WHERE polled IS NOT NULL AND records IS NOT NULL
GROUP BY ALL
