SELECT pmid,
    count(*) FILTER (name = 'info') AS n_info,
    count(*) FILTER (name = 'acc') AS n_acc,
    count(*) FILTER (name = 'mesh') AS n_mesh,
    count(*) FILTER (name = 'ids') AS n_ids,
    count(*) FILTER (name = 'type') AS n_type
FROM (
    SELECT pmid, 'info' AS name FROM current_info
    UNION ALL SELECT pmid, 'acc' FROM current_acc
    UNION ALL SELECT pmid, 'mesh' FROM current_mesh
    UNION ALL SELECT pmid, 'ids' FROM current_alt
    UNION ALL SELECT pmid, 'type' FROM current_type
)
GROUP BY pmid
