SELECT journal, pub_year, count(*) AS n_citations, count(abstract) AS n_with_abstract
FROM citations
GROUP BY journal, pub_year
