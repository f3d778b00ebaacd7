WITH sized AS (SELECT *, count(*) OVER (PARTITION BY pmid) AS k FROM authorships)
SELECT a.author.last_name AS last_name_a, a.author.fore_name AS fore_name_a,
    b.author.last_name AS last_name_b, b.author.fore_name AS fore_name_b,
    count(*) AS n_papers, sum(1 / (a.k - 1)) AS strength
FROM sized a JOIN sized b ON a.pmid = b.pmid AND a.author < b.author
GROUP BY ALL
HAVING count(*) >= 2
