SELECT pub_type, pub_year, count(*) AS n_citations, count(*) / n_year AS year_share,
    count(*) FILTER (pmid IN (SELECT pmid FROM trials)) AS n_with_trial
FROM (SELECT *, count(*) OVER (PARTITION BY pub_year) AS n_year FROM citations WHERE pub_year IS NOT NULL)
JOIN (SELECT DISTINCT * FROM current_type WHERE pub_type <> '') USING (pmid)
GROUP BY pub_type, pub_year, n_year
