-- What the staged rows mean. Every other statement may use these names.
WITH deleted AS (
    SELECT DISTINCT TRY_CAST(line_text AS BIGINT) AS pmid
    FROM deleted_pmids
    WHERE TRY_CAST(line_text AS BIGINT)::VARCHAR = line_text
), all_versions AS (
    SELECT pmid, section_no, TRY_CAST(regexp_extract(pmc, '^PMC([0-9]+)', 1) AS BIGINT) AS pmcid
    FROM staged_ids
    WHERE pmid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pmid, section_no ORDER BY line_id) = 1
), versions AS (
    SELECT * FROM all_versions ANTI JOIN deleted USING (pmid)
    QUALIFY section_no = max(section_no) OVER (PARTITION BY pmid)
), typed_info AS (
    SELECT line_id, pmid, section_no,
        CASE WHEN concat(firstauthor, pub_year, journal, title, abstract) <> '' THEN concat(firstauthor) END AS firstauthor,
        CASE WHEN regexp_full_match(pub_year, '[0-9]{1,9}') THEN pub_year::INT END AS pub_year,
        CASE WHEN concat(journal, title, abstract) <> '' THEN concat(journal) END AS journal,
        CASE WHEN concat(title, abstract) <> '' THEN concat(title) END AS title,
        nullif(abstract, '') AS abstract
    FROM staged_info
), typed_acc AS (
    SELECT pmid, section_no, CASE WHEN concat(bank, acc) <> '' THEN concat(bank) END AS bank, nullif(acc, '') AS acc
    FROM staged_accessions
), typed_mesh AS (
    SELECT pmid, section_no, pmcid,
        CASE WHEN concat(mesh, mesh_major, qual, qual_major) <> '' THEN concat(mesh) END AS mesh,
        CASE WHEN concat(mesh_major, qual, qual_major) <> '' THEN concat(mesh_major) END AS mesh_major,
        CASE WHEN concat(qual, qual_major) <> '' THEN concat(qual) END AS qual,
        nullif(qual_major, '') AS qual_major
    FROM staged_mesh JOIN all_versions USING (pmid, section_no)
), typed_ids AS (
    SELECT * FROM (
        SELECT pmid, section_no, unnest(list_distinct([pmc, doi, pii, mid, pmcid, medline, pmpid])) AS alt
        FROM staged_ids
    ) WHERE alt <> ''
), typed_type AS (
    SELECT pmid, section_no, nullif(pub_type, '') AS pub_type FROM staged_types
), row_sizes AS (
    SELECT pmid, section_no, strlen(concat(pmid, section_no, firstauthor, pub_year, journal, title, abstract)) AS size
    FROM typed_info
    UNION ALL SELECT pmid, section_no, strlen(concat(pmid, bank, acc)) FROM typed_acc
    UNION ALL SELECT pmid, section_no, strlen(concat(pmid, pmcid, mesh, mesh_major, qual, qual_major)) FROM typed_mesh
    UNION ALL SELECT pmid, section_no, strlen(concat(pmid, alt)) FROM typed_ids
    UNION ALL SELECT pmid, section_no, strlen(concat(pmid, pub_type)) FROM typed_type
), current_info AS (
    SELECT * FROM typed_info SEMI JOIN versions USING (pmid, section_no)
), current_acc AS (
    SELECT * EXCLUDE (section_no) FROM typed_acc SEMI JOIN versions USING (pmid, section_no)
), current_mesh AS (
    SELECT * EXCLUDE (section_no) FROM typed_mesh SEMI JOIN versions USING (pmid, section_no)
), current_alt AS (
    SELECT * EXCLUDE (section_no) FROM typed_ids SEMI JOIN versions USING (pmid, section_no)
), current_type AS (
    SELECT * EXCLUDE (section_no) FROM typed_type SEMI JOIN versions USING (pmid, section_no)
), current_ids AS (
    SELECT * FROM staged_ids SEMI JOIN versions USING (pmid, section_no)
), citations AS (
    SELECT pmid, pmcid, pub_year, nullif(journal, '') AS journal, nullif(title, '') AS title, abstract
    FROM typed_info JOIN versions USING (pmid, section_no)
    QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY line_id) = 1
), headings AS (
    SELECT DISTINCT pmid, mesh FROM current_mesh WHERE mesh <> ''
), trials AS (
    SELECT DISTINCT pmid, acc AS trial_id FROM current_acc WHERE regexp_full_match(acc, 'NCT[0-9]+')
), mentions AS (
    SELECT pmid, last_name, concat(fore_name) AS fore_name, nullif(affiliation, '') AS affiliation,
        CASE WHEN regexp_full_match(pub_year, '[0-9]{1,9}') THEN pub_year::INT END AS pub_year
    FROM staged_authors SEMI JOIN versions USING (pmid, section_no)
    WHERE last_name <> ''
), authorships AS (
    SELECT DISTINCT pmid, {last_name: last_name, fore_name: fore_name} AS author FROM mentions
), requests AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(key_value, '[0-9]{1,18}') THEN key_value::BIGINT END AS key_number
    FROM lookup_requests
)
