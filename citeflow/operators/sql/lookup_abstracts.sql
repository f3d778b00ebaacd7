SELECT request_id, key_number AS pmid, abstract
FROM requests LEFT JOIN abstract_store s ON s.pmid = key_number
WHERE key_kind = 'pmid'
