SELECT slot, id_value, count(DISTINCT pmid) AS n_pmids, list_sort(list(DISTINCT pmid)) AS pmids
FROM (
    SELECT pmid, unnest(['pmc', 'doi', 'pii', 'mid', 'pmcid', 'medline', 'pmpid']) AS slot,
        unnest([pmc, lower(doi), pii, mid, pmcid, medline, pmpid]) AS id_value
    FROM current_ids
)
WHERE id_value <> ''
GROUP BY slot, id_value
HAVING n_pmids > 1
