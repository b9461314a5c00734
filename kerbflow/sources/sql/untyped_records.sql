-- Each element of each valid mobility reply, with the time of its poll in UTC.
-- uses: mobility_documents
SELECT feed, doc_id, fetched_at, make_timestamp(polled * 1000000) AS last_updated,
       (generate_subscripts(records, 1) - 1)::INTEGER AS record_idx, unnest(records) AS r
FROM mobility_documents
WHERE polled IS NOT NULL
