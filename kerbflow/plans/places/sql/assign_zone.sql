-- uses: position_zones
SELECT legacy_log.*, feature_idx, qname, qnr
FROM legacy_log LEFT JOIN position_zones USING (lat, lon)
