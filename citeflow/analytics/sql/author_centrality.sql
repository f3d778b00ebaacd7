WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.author, b.author AS other
    FROM authorships a JOIN authorships b ON a.pmid = b.pmid AND a.author <> b.author
), scores AS (
    SELECT 0 AS iteration, author, count(*) AS n_coauthors, count(*) OVER () AS n, 1 / count(*) OVER () AS score
    FROM links GROUP BY author
    UNION ALL
    SELECT iteration + 1, other, count(*), n, 0.15::DOUBLE / n + 0.85 * sum(score / n_coauthors)
    FROM scores JOIN links USING (author)
    WHERE iteration < 20
    GROUP BY iteration, other, n
)
SELECT author.last_name, author.fore_name, n_coauthors, score FROM scores WHERE iteration = 20
