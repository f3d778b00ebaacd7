WITH texts AS (
    SELECT pmid, words, count(*) OVER () AS n, len(words) / avg(len(words)) OVER () AS relative_length
    FROM (SELECT pmid, regexp_extract_all(concat(title, ' ', abstract), '[\p{L}\p{N}]+') AS words FROM citations)
), postings AS (
    SELECT pmid, word, n, relative_length, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df
    FROM (SELECT pmid, n, relative_length, lower(unnest(words)) AS word FROM texts)
    GROUP BY pmid, word, n, relative_length
), terms AS (
    SELECT DISTINCT key_value AS search_text, lower(unnest(regexp_extract_all(key_value, '[\p{L}\p{N}]+'))) AS word
    FROM requests WHERE key_kind = 'words'
), scored AS (
    SELECT search_text, pmid,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM terms JOIN postings USING (word)
    GROUP BY search_text, pmid
)
SELECT search_text, (row_number() OVER (PARTITION BY search_text ORDER BY round(score, 6) DESC, pmid))::INT AS hit_no,
    pmid, score
FROM scored
QUALIFY hit_no <= 10
