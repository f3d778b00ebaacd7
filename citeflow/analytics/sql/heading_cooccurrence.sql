WITH counted AS (SELECT *, count(*) OVER (PARTITION BY mesh) AS n FROM headings)
SELECT a.mesh AS mesh_a, b.mesh AS mesh_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT pmid) FROM headings) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.pmid = b.pmid AND a.mesh < b.mesh
GROUP BY a.mesh, b.mesh, a.n, b.n
HAVING count(*) >= 3
