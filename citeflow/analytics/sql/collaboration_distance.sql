WITH RECURSIVE seats AS MATERIALIZED (
    FROM authorships
), reached(author, distance) USING KEY (author) AS (
    (SELECT author, 0 FROM seats GROUP BY author ORDER BY count(*) DESC, author LIMIT 1)
    UNION ALL
    SELECT DISTINCT b.author, r.distance + 1
    FROM reached r JOIN seats a ON a.author = r.author JOIN seats b ON b.pmid = a.pmid
    ANTI JOIN recurring.reached known ON known.author = b.author
)
SELECT DISTINCT author.last_name, author.fore_name, distance FROM seats LEFT JOIN reached USING (author)
