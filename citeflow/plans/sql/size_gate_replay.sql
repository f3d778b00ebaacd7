WITH RECURSIVE cutoffs AS (
    SELECT 30 AS cutoff UNION SELECT section_no FROM staged_ids WHERE section_no > 30
), chosen AS (
    SELECT cutoff, pmid, max(section_no) AS section_no
    FROM all_versions ANTI JOIN deleted USING (pmid) JOIN cutoffs ON section_no <= cutoff
    GROUP BY cutoff, pmid
), builds AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY cutoff) AS step, cutoff, coalesce(sum(size), 0)::BIGINT AS size_bytes
    FROM cutoffs LEFT JOIN chosen USING (cutoff) LEFT JOIN row_sizes USING (pmid, section_no)
    GROUP BY cutoff
), verdicts AS (
    SELECT step, cutoff AS section_no, size_bytes, NULL::INT AS deployed_section, NULL::DOUBLE AS size_ratio,
        true AS published
    FROM builds WHERE step = 1
    UNION ALL
    SELECT b.step, b.cutoff, b.size_bytes, d.cutoff, b.size_bytes / nullif(d.size_bytes, 0) AS ratio,
        coalesce(ratio > 0.9 AND ratio < 1.1, false)
    FROM verdicts v
    JOIN builds b ON b.step = v.step + 1
    JOIN builds d ON d.cutoff = if(v.published, v.section_no, v.deployed_section)
)
SELECT * EXCLUDE (step) FROM verdicts
