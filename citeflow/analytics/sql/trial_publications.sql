SELECT trial_id, list(pmid ORDER BY pmid) AS pmids, count(*) AS n_papers, count(pmcid) AS n_full_text,
    min(pub_year) AS first_year, max(pub_year) AS last_year
FROM trials JOIN citations USING (pmid)
GROUP BY trial_id
