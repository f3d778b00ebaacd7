WITH RECURSIVE held AS (
    SELECT pmid, 'doi ' || lower(doi) AS identifier FROM current_ids WHERE doi <> ''
    UNION ALL
    SELECT pmid, regexp_extract(pmc, '^PMC[0-9]+') FROM current_ids WHERE regexp_matches(pmc, '^PMC[0-9]')
), links AS MATERIALIZED (
    SELECT DISTINCT a.pmid, b.pmid AS other FROM held a JOIN held b USING (identifier) WHERE a.pmid <> b.pmid
), reachable AS (
    SELECT pmid, pmid AS origin FROM links
    UNION
    SELECT other, origin FROM reachable JOIN links USING (pmid) WHERE origin < other
)
SELECT pmid, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reachable
GROUP BY pmid
