WITH remaining AS (
    SELECT * FROM all_versions WHERE section_no <> 86 QUALIFY section_no = max(section_no) OVER (PARTITION BY pmid)
), table_rows AS (
    SELECT pmid, section_no, 'info' AS name FROM typed_info
    UNION ALL SELECT pmid, section_no, 'acc' FROM typed_acc
    UNION ALL SELECT pmid, section_no, 'mesh' FROM typed_mesh
    UNION ALL SELECT pmid, section_no, 'ids' FROM typed_ids
    UNION ALL SELECT pmid, section_no, 'type' FROM typed_type
)
SELECT v.pmid,
    CASE WHEN r.pmid IS NULL THEN 'removed' WHEN v.section_no = 86 THEN 'restored' ELSE 'kept' END AS action,
    r.section_no,
    r.pmcid,
    count(*) FILTER (name = 'info') AS n_info,
    count(*) FILTER (name = 'acc') AS n_acc,
    count(*) FILTER (name = 'mesh') AS n_mesh,
    count(*) FILTER (name = 'ids') AS n_ids,
    count(*) FILTER (name = 'type') AS n_type
FROM versions v
LEFT JOIN remaining r ON r.pmid = v.pmid
LEFT JOIN table_rows t ON t.pmid = r.pmid AND t.section_no = r.section_no
GROUP BY ALL
