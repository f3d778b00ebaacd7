SELECT pmid, v.pmcid, nullif(lower(doi), '') AS doi, nullif(pii, '') AS pii, nullif(mid, '') AS mid
FROM staged_ids JOIN versions v USING (pmid, section_no)
QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY line_id) = 1
