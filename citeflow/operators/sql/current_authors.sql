SELECT pmid,
    CASE WHEN regexp_full_match(pub_year, '[0-9]{1,9}') THEN pub_year::INT END AS pub_year,
    CASE WHEN concat(last_name, fore_name, initials, affiliation) <> '' THEN concat(last_name) END AS last_name,
    CASE WHEN concat(fore_name, initials, affiliation) <> '' THEN concat(fore_name) END AS fore_name,
    CASE WHEN concat(initials, affiliation) <> '' THEN concat(initials) END AS initials,
    nullif(affiliation, '') AS affiliation
FROM staged_authors SEMI JOIN versions USING (pmid, section_no)
