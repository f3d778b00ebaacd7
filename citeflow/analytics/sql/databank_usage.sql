SELECT bank, pub_year, count(DISTINCT pmid) AS n_citations, count(DISTINCT acc) AS n_accessions,
    count(DISTINCT acc) FILTER (pub_year = first_year) AS n_first_cited
FROM (
    SELECT pmid, bank, acc, pub_year, min(pub_year) OVER (PARTITION BY bank, acc) AS first_year
    FROM current_acc JOIN citations USING (pmid)
    WHERE acc <> '' AND pub_year IS NOT NULL
)
GROUP BY bank, pub_year
