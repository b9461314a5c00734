-- uses: untyped_records
SELECT feed, member.key AS field,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type)
       END AS json_type,
       count(*) AS records, min(last_updated) AS first_seen, max(last_updated) AS last_seen
FROM untyped_records, LATERAL json_each(r) AS member
WHERE json_type(r) = 'OBJECT'
GROUP BY ALL
