WITH searches AS (
    SELECT search_text, [term FOR term IN terms IF term <> '' AND term[1] <> '-'] AS required,
        [term[2:] FOR term IN terms IF term[1] = '-'] AS unwanted
    FROM (SELECT DISTINCT key_value AS search_text, string_split(key_value, ' ') AS terms FROM requests WHERE key_kind = 'subjects')
)
SELECT search_text, pmid, pmcid
FROM (SELECT pmid, list(mesh) AS codes FROM headings GROUP BY pmid)
JOIN searches ON len(required) > 0 AND list_has_all(codes, required) AND NOT list_has_any(codes, unwanted)
JOIN versions USING (pmid)
