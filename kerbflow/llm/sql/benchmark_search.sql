-- Every document scored for every benchmark item by integer BM25, and the best twenty of each.
WITH words AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT DISTINCT true, item_id, text FROM benchmark
    )
),
postings AS (SELECT id AS doc_id, term, count(*) AS tf FROM words WHERE NOT is_item GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY ALL),
corpus AS (SELECT count(*) AS documents, sum(n) AS occurrences FROM lengths),
norms AS (SELECT doc_id, 75 + 25 * n * documents // occurrences AS m FROM lengths, corpus),
weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus
    GROUP BY term, documents
),
scores AS (
    SELECT id AS item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m))) AS score
    FROM words JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    WHERE is_item
    GROUP BY ALL
)
SELECT
    item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id,
    score::BIGINT AS score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
