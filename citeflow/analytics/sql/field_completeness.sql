SELECT grouping(pub_year) = 1 AS is_total, pub_year, count(*) AS n_citations, count(abstract) AS n_abstract,
    count(*) FILTER (pmid IN (SELECT pmid FROM headings)) AS n_headings,
    count(*) FILTER (pmid IN (SELECT pmid FROM current_ids WHERE doi <> '')) AS n_doi,
    count(pmcid) AS n_full_text,
    count(*) FILTER (
        pmid IN (SELECT pmid FROM staged_authors SEMI JOIN versions USING (pmid, section_no) WHERE affiliation <> '')
    ) AS n_affiliation,
    count(*) FILTER (pmid IN (SELECT pmid FROM current_acc WHERE acc <> '')) AS n_accession
FROM citations
GROUP BY ROLLUP (pub_year)
