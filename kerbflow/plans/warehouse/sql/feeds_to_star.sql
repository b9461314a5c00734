-- uses: facts_from_feeds
SELECT * EXCLUDE (with_late) FROM facts_from_feeds WHERE with_late
