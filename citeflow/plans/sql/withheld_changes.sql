WITH version_sizes AS (
    SELECT pmid, section_no, sum(size)::BIGINT AS size FROM row_sizes GROUP BY pmid, section_no
), deployed AS (
    SELECT pmid, max(section_no) AS old_section FROM all_versions WHERE section_no <= 50 GROUP BY pmid
), merged AS (
    SELECT pmid, max(section_no) AS new_section FROM all_versions ANTI JOIN deleted USING (pmid) GROUP BY pmid
), changed AS (
    SELECT * FROM deployed FULL JOIN merged USING (pmid) WHERE old_section IS DISTINCT FROM new_section
)
SELECT c.pmid,
    CASE WHEN old_section IS NULL THEN 'added' WHEN new_section IS NULL THEN 'removed' ELSE 'revised' END AS change,
    old_section, new_section, coalesce(n.size, 0) - coalesce(o.size, 0) AS size_change
FROM changed c
LEFT JOIN version_sizes o ON o.pmid = c.pmid AND o.section_no = old_section
LEFT JOIN version_sizes n ON n.pmid = c.pmid AND n.section_no = new_section
