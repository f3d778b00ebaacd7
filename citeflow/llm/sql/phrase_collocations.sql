WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), frequent AS MATERIALIZED (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, count(*) AS f
    FROM (
        SELECT lang, unnest([words[start : start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS words
        FROM pieces, range(1, 6) AS sizes(size)
    )
    GROUP BY ALL HAVING f >= 100
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM frequent
), scored AS (
    SELECT c.lang, c.phrase, c.f AS a, first.f AS l, rest.f AS r, n,
        (1000 * c.f::HUGEINT * n // (first.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts c
    JOIN totals USING (lang)
    JOIN frequent first ON first.lang = c.lang AND first.words = c.words[:k]
    JOIN frequent rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored s
WHERE NOT EXISTS (
    SELECT 1 FROM frequent longer
    WHERE longer.lang = s.lang AND longer.f >= s.a AND longer.phrase <> s.phrase
        AND contains(' ' || longer.phrase || ' ', ' ' || s.phrase || ' ')
)
QUALIFY rank <= 2000
