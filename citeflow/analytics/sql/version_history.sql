SELECT pmid, section_no, (row_number() OVER history)::INT AS version_no, lead(section_no) OVER history AS next_section,
    count(*) AS n_records, bool_or(v.pmid IS NOT NULL) AS is_current
FROM staged_ids LEFT JOIN versions v USING (pmid, section_no)
WHERE pmid IS NOT NULL
GROUP BY pmid, section_no
WINDOW history AS (PARTITION BY pmid ORDER BY section_no)
