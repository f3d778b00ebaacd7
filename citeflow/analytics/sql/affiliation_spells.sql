WITH yearly AS (
    SELECT last_name, fore_name, pub_year, affiliation
    FROM mentions WHERE pub_year IS NOT NULL AND affiliation IS NOT NULL
    GROUP BY last_name, fore_name, pub_year, affiliation
    QUALIFY row_number() OVER (PARTITION BY last_name, fore_name, pub_year ORDER BY count(DISTINCT pmid) DESC, affiliation) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY last_name, fore_name ORDER BY pub_year)
        - row_number() OVER (PARTITION BY last_name, fore_name, affiliation ORDER BY pub_year) AS run
    FROM yearly
)
SELECT last_name, fore_name, (row_number() OVER (PARTITION BY last_name, fore_name ORDER BY min(pub_year)))::INT AS spell_no,
    affiliation, min(pub_year) AS first_year, max(pub_year) AS last_year, count(*) AS n_years
FROM runs
GROUP BY last_name, fore_name, affiliation, run
