WITH files AS (
    SELECT *, TRY_CAST(regexp_extract(file_name, 'n([0-9]{1,9})\.xml', 1) AS INT) AS section_no,
        folder IN ('baseline', 'updatefiles') AND file_name GLOB 'cite*n*.xml.gz' AS listed
    FROM feed_files
)
SELECT file_id, section_no,
    CASE WHEN listed THEN row_number() OVER (PARTITION BY listed ORDER BY folder, file_name) - 1 END::INT AS file_index,
    (SELECT count(*) FROM feed_records r WHERE r.file_id = f.file_id) AS n_elements,
    listed AND EXISTS (
        SELECT 1 FROM files o
        WHERE o.listed AND o.folder = f.folder AND o.section_no > f.section_no AND o.landed_at < f.landed_at
    ) AS is_late
FROM files f
