SELECT trial_id, pmid, pub_year, title, coalesce(c.abstract, nullif(s.abstract, '')) AS abstract,
    CASE WHEN c.abstract <> '' THEN 'snapshot' WHEN s.abstract <> '' THEN 'index' ELSE 'none' END AS abstract_source
FROM trials JOIN citations c USING (pmid) LEFT JOIN abstract_store s USING (pmid)
