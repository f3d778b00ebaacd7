SELECT request_id, pmid, count(pmid) OVER (PARTITION BY request_id) AS n_matches
FROM requests LEFT JOIN (SELECT DISTINCT * FROM current_alt) ON alt = key_value
WHERE key_kind = 'alt'
