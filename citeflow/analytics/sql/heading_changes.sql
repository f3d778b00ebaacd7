WITH revisions AS (
    SELECT pmid, section_no, lag(section_no) OVER (PARTITION BY pmid ORDER BY section_no) AS previous_section
    FROM all_versions QUALIFY previous_section IS NOT NULL
)
SELECT r.pmid, r.section_no, mesh, previous_section,
    if(max(m.section_no) = r.section_no, 'added', 'removed') AS change_kind
FROM revisions r JOIN staged_mesh m ON m.pmid = r.pmid AND m.section_no IN (r.section_no, previous_section)
WHERE mesh <> ''
GROUP BY r.pmid, r.section_no, mesh, previous_section
HAVING count(DISTINCT m.section_no) = 1
