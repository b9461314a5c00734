-- uses: zoned_listings
SELECT * EXCLUDE (doc_id) FROM zoned_listings
