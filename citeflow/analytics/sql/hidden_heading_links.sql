WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY mesh) AS n FROM headings
), together AS (
    SELECT a.mesh, b.mesh AS other_mesh, a.n * b.n AS product, count(*) AS n_both
    FROM counted a JOIN counted b USING (pmid)
    GROUP BY ALL
), associated AS (
    SELECT mesh, other_mesh AS bridge, n_both FROM together
    WHERE mesh <> other_mesh AND n_both >= 3 AND n_both * (SELECT count(DISTINCT pmid) FROM headings) >= 2 * product
), bridged AS (
    SELECT a.mesh, b.mesh AS other_mesh, count(*) AS n_bridges, sum(least(a.n_both, b.n_both))::BIGINT AS strength
    FROM associated a JOIN associated b USING (bridge)
    GROUP BY ALL
)
SELECT mesh, row_number() OVER (PARTITION BY mesh ORDER BY n_bridges DESC, strength DESC, other_mesh)::INT AS link_no,
    other_mesh, n_bridges, strength
FROM bridged ANTI JOIN together USING (mesh, other_mesh)
QUALIFY link_no <= 10
