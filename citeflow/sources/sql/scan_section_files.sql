WITH layouts(file_name, table_name, first_field, width) AS (
    VALUES ('pub-info', 'info', 3, 5), ('pub-ids', 'ids', 2, 7), ('pmid-mesh', 'mesh', 2, 4),
        ('author-info', 'authors', 2, 5), ('pub-type', 'types', 2, 1), ('pub-acc', 'accessions', 2, 2)
), lines AS (
    SELECT line_id, regexp_extract(file_path, '^sections/([0-9]{1,9})/(.*)\.txt\.gz$', ['section', 'name']) AS path,
        string_split(
            regexp_replace(line_text, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), chr(9)
        ) AS parts
    FROM section_lines
)
SELECT line_id, table_name, path.section::INT AS section_no, parts[1]::BIGINT AS pmid,
    list_resize(parts[first_field:], width) AS fields
FROM lines JOIN layouts ON path.name = file_name
WHERE regexp_full_match(parts[1], '[0-9]{1,18}')
