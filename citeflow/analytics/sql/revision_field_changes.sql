WITH fields AS (
    SELECT pmid, section_no, unnest(['firstauthor', 'pub_year', 'journal', 'title', 'abstract']) AS field_name,
        concat(unnest([firstauthor, pub_year, journal, title, abstract])) AS new_value
    FROM (
        FROM staged_info WHERE pmid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY pmid, section_no ORDER BY line_id) = 1
    )
)
SELECT pmid, section_no, field_name, lag(section_no) OVER history AS previous_section,
    lag(new_value) OVER history AS old_value, new_value
FROM fields
WINDOW history AS (PARTITION BY pmid, field_name ORDER BY section_no)
QUALIFY old_value <> new_value
