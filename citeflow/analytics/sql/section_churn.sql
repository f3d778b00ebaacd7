SELECT section_no, count(*) AS n_records,
    count(DISTINCT pmid) FILTER (section_no = oldest) AS n_new,
    count(DISTINCT pmid) FILTER (section_no > oldest) AS n_revised,
    count(DISTINCT pmid) FILTER (is_deleted) AS n_deleted,
    count(DISTINCT pmid) FILTER (NOT is_deleted AND section_no < newest) AS n_superseded,
    count(DISTINCT pmid) FILTER (NOT is_deleted AND section_no = newest) AS n_current
FROM staged_ids
JOIN (
    SELECT pmid, min(section_no) AS oldest, max(section_no) AS newest, pmid IN (FROM deleted) AS is_deleted
    FROM staged_ids GROUP BY pmid
) USING (pmid)
GROUP BY section_no
