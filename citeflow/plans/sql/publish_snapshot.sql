WITH RECURSIVE cutoffs(build_no, cutoff) AS (
    VALUES (1, 30), (2, 50), (3, 2147483647)
), chosen AS (
    SELECT build_no, pmid, max(section_no) AS section_no
    FROM all_versions ANTI JOIN deleted USING (pmid) JOIN cutoffs ON section_no <= cutoff
    GROUP BY build_no, pmid
), builds AS (
    SELECT build_no,
        (SELECT coalesce(sum(size), 0)::BIGINT FROM chosen c JOIN row_sizes USING (pmid, section_no)
            WHERE c.build_no = cutoffs.build_no) AS size_bytes,
        (SELECT count(*) FROM chosen c JOIN staged_info USING (pmid, section_no)
            WHERE c.build_no = cutoffs.build_no) AS info_rows
    FROM cutoffs
), verdicts AS (
    SELECT build_no, size_bytes, NULL::BIGINT AS deployed_bytes, NULL::DOUBLE AS size_ratio, true AS published,
        info_rows AS visible_info_rows
    FROM builds WHERE build_no = 1
    UNION ALL
    SELECT b.build_no, b.size_bytes, if(v.published, v.size_bytes, v.deployed_bytes) AS yardstick,
        b.size_bytes / nullif(yardstick, 0) AS ratio, coalesce(ratio > 0.9 AND ratio < 1.1, false) AS passed,
        if(passed, b.info_rows, v.visible_info_rows)
    FROM verdicts v JOIN builds b ON b.build_no = v.build_no + 1
)
SELECT * FROM verdicts
