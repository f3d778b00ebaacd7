WITH answers AS (
    SELECT pmid, pub_year, journal, title,
        ARRAY(SELECT mesh FROM headings r WHERE r.pmid = c.pmid ORDER BY 1) AS headings,
        ARRAY(SELECT DISTINCT pub_type FROM current_type r WHERE r.pmid = c.pmid AND pub_type <> '' ORDER BY 1) AS pub_types,
        ARRAY(SELECT DISTINCT acc FROM current_acc r WHERE r.pmid = c.pmid AND acc <> '' ORDER BY 1) AS accessions,
        ARRAY(SELECT DISTINCT alt FROM current_alt r WHERE r.pmid = c.pmid ORDER BY 1) AS alt_ids
    FROM citations c
)
SELECT request_id, answers.* FROM requests LEFT JOIN answers ON pmid = key_number WHERE key_kind = 'pmid'
