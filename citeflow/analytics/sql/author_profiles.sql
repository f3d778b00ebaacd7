SELECT last_name, fore_name, count(DISTINCT pmid) AS n_papers, min(pub_year) AS first_year, max(pub_year) AS last_year,
    count(DISTINCT affiliation) AS n_affiliations,
    first(affiliation ORDER BY pub_year DESC NULLS LAST, pmid DESC, affiliation) FILTER (affiliation IS NOT NULL)
        AS latest_affiliation
FROM mentions
GROUP BY last_name, fore_name
