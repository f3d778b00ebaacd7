WITH RECURSIVE total AS (
    SELECT count(DISTINCT pmid) AS n FROM headings
), common AS MATERIALIZED (
    SELECT * FROM headings QUALIFY count(*) OVER (PARTITION BY mesh) >= 5
), subsets AS (
    SELECT pmid, [mesh] AS heading_set FROM common
    UNION ALL
    SELECT pmid, list_append(heading_set, mesh) FROM subsets JOIN common USING (pmid)
    WHERE len(heading_set) < 4 AND mesh > heading_set[-1]
)
SELECT heading_set, len(heading_set)::INT AS set_size, count(*) AS n_citations, count(*) / (FROM total) AS support
FROM subsets
WHERE len(heading_set) > 1
GROUP BY heading_set
HAVING count(*) >= 5 AND count(*) * 1000 >= (FROM total)
