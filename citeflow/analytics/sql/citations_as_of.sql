SELECT pmid, section_no, pub_year, nullif(journal, '') AS journal, nullif(title, '') AS title, n_later_versions
FROM typed_info
JOIN (
    SELECT pmid, max(section_no) FILTER (section_no <= 60) AS section_no,
        count(*) FILTER (section_no > 60) AS n_later_versions
    FROM all_versions GROUP BY pmid
) USING (pmid, section_no)
QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY line_id) = 1
