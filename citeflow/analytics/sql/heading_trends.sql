WITH indexed AS (
    SELECT * FROM citations JOIN headings USING (pmid) WHERE pub_year IS NOT NULL
), counts AS (
    SELECT mesh, pub_year, count(*) AS n_citations, count(pmcid) AS n_full_text FROM indexed GROUP BY mesh, pub_year
)
SELECT c.*, c.n_citations / n_year AS year_share, coalesce(p.n_citations, 0) AS n_previous_year
FROM counts c
JOIN (SELECT pub_year, count(DISTINCT pmid) AS n_year FROM indexed GROUP BY pub_year) USING (pub_year)
LEFT JOIN counts p ON p.mesh = c.mesh AND p.pub_year = c.pub_year - 1
