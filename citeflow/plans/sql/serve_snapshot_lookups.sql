WITH stored AS (
    SELECT 'info' AS table_name, pmid,
        [section_no::VARCHAR, firstauthor, pub_year::VARCHAR, journal, title, abstract] AS fields,
        MAP {'pmid': pmid::VARCHAR} AS keys
    FROM current_info
    UNION ALL SELECT 'acc', pmid, [bank, acc], MAP {'pmid': pmid::VARCHAR, 'bank': bank, 'acc': acc} FROM current_acc
    UNION ALL SELECT 'mesh', pmid, [pmcid::VARCHAR, mesh, mesh_major, qual, qual_major],
        MAP {'pmid': pmid::VARCHAR, 'pmcid': pmcid::VARCHAR, 'mesh': mesh, 'qual': qual}
    FROM current_mesh
    UNION ALL SELECT 'ids', pmid, [alt], MAP {'pmid': pmid::VARCHAR, 'alt': alt} FROM current_alt
    UNION ALL SELECT 'type', pmid, [pub_type], MAP {'pmid': pmid::VARCHAR} FROM current_type
), keyed AS (
    SELECT * EXCLUDE (keys), unnest(map_keys(keys)) AS key_kind, unnest(map_values(keys)) AS sought FROM stored
), asked AS (
    SELECT DISTINCT key_kind, key_value, if(key_kind IN ('pmid', 'pmcid'), key_number::VARCHAR, key_value) AS sought
    FROM requests
    WHERE key_kind IN ('pmid', 'bank', 'acc', 'pmcid', 'mesh', 'qual', 'alt') AND key_value <> ''
)
SELECT key_kind, key_value, table_name, pmid, [coalesce(field, '') FOR field IN fields] AS row_values
FROM asked LEFT JOIN keyed USING (key_kind, sought)
