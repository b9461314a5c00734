-- uses: typed_records, provider_entries, position_zones
SELECT provider_id,
       CASE WHEN known.provider_id IS NULL THEN 'unknown_provider'
            WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
            WHEN NOT in_box THEN 'outside_box'
            WHEN provider_id NOT IN ('glyvo', 'larkel-city-escooter', 'zippa.example')
                THEN 'other_provider'
            WHEN qname IS NULL THEN 'no_zone'
            ELSE 'loaded'
       END AS outcome,
       count(*) AS records
FROM typed_records
LEFT JOIN (SELECT DISTINCT provider_id FROM provider_entries) AS known USING (provider_id)
LEFT JOIN position_zones USING (lat, lon)
WHERE feed = 'vehicles'
GROUP BY ALL
