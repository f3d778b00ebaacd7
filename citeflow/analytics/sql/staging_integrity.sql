WITH staged AS (
    SELECT 'info' AS table_name, pmid, section_no, [firstauthor, pub_year, journal, title, abstract] AS fields
    FROM staged_info
    UNION ALL SELECT 'ids', pmid, section_no, [pmc, doi, pii, mid, pmcid, medline, pmpid] FROM staged_ids
    UNION ALL SELECT 'mesh', pmid, section_no, [mesh, mesh_major, qual, qual_major] FROM staged_mesh
    UNION ALL SELECT 'authors', pmid, section_no, [pub_year, last_name, fore_name, initials, affiliation] FROM staged_authors
    UNION ALL SELECT 'types', pmid, section_no, [pub_type] FROM staged_types
    UNION ALL SELECT 'accessions', pmid, section_no, [bank, acc] FROM staged_accessions
), checked AS (
    SELECT *, pmid IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM staged o
        WHERE o.pmid = s.pmid AND o.section_no = s.section_no AND o.table_name = if(s.table_name = 'ids', 'info', 'ids')
    ) AS is_orphan
    FROM staged s
)
SELECT table_name, section_no, count(*) AS n_rows, count(*) - count(pmid) AS n_no_pmid,
    count(*) FILTER (list_count(fields) < len(fields)) AS n_short,
    count(*) FILTER (is_orphan) AS n_orphans,
    count(*) - count(DISTINCT (pmid, fields)) AS n_repeats
FROM checked
GROUP BY table_name, section_no
