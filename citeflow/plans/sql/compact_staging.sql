SELECT table_name, section_no, count(*) AS rows_before, count(*) FILTER (section_no = newest) AS rows_after
FROM (
    SELECT 'info' AS table_name, pmid, section_no FROM staged_info
    UNION ALL SELECT 'ids', pmid, section_no FROM staged_ids
    UNION ALL SELECT 'mesh', pmid, section_no FROM staged_mesh
    UNION ALL SELECT 'authors', pmid, section_no FROM staged_authors
    UNION ALL SELECT 'types', pmid, section_no FROM staged_types
    UNION ALL SELECT 'accessions', pmid, section_no FROM staged_accessions
)
LEFT JOIN (SELECT pmid, max(section_no) AS newest FROM staged_ids GROUP BY pmid) USING (pmid)
GROUP BY table_name, section_no
