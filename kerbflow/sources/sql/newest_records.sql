-- The records of each feed's latest valid poll.
-- uses: mobility_documents, typed_records
SELECT *
FROM typed_records AS t
WHERE last_updated = (
    SELECT make_timestamp(max(polled) * 1000000)
    FROM mobility_documents AS d
    WHERE d.feed = t.feed AND records IS NOT NULL
)
