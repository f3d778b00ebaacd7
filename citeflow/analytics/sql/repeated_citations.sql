SELECT pmid, section_no, count(*) AS n_copies,
    count(DISTINCT (concat(firstauthor), concat(pub_year), concat(journal), concat(title), concat(abstract))) AS n_variants,
    (SELECT count(DISTINCT nullif(pmc, '')) FROM current_ids c WHERE c.pmid = i.pmid) AS n_pmc_values
FROM staged_info i SEMI JOIN versions USING (pmid, section_no)
GROUP BY pmid, section_no
HAVING count(*) > 1
