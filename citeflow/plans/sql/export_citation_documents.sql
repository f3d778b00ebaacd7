WITH author_rows AS (
    SELECT DISTINCT pmid, {
        last_name: concat(last_name), fore_name: concat(fore_name),
        initials: concat(initials), affiliation: concat(affiliation)
    } AS author
    FROM staged_authors SEMI JOIN versions USING (pmid, section_no)
    WHERE concat(last_name, fore_name, initials, affiliation) <> ''
), heading_rows AS (
    SELECT pmid, {
        mesh: mesh,
        is_major: count(*) FILTER ('Y' IN (mesh_major, qual_major)) > 0,
        qualifiers: list_sort(list_distinct(list(nullif(qual, ''))))
    } AS heading
    FROM current_mesh WHERE mesh <> '' GROUP BY pmid, mesh
), accession_rows AS (
    SELECT DISTINCT pmid, {bank: bank, acc: acc} AS accession FROM current_acc WHERE acc <> ''
)
SELECT c.*,
    list_sort(ARRAY(SELECT author FROM author_rows r WHERE r.pmid = c.pmid)) AS authors,
    list_sort(ARRAY(SELECT heading FROM heading_rows r WHERE r.pmid = c.pmid)) AS headings,
    list_sort(ARRAY(SELECT accession FROM accession_rows r WHERE r.pmid = c.pmid)) AS accessions,
    list_sort(ARRAY(SELECT DISTINCT pub_type FROM current_type WHERE pmid = c.pmid AND pub_type <> '')) AS pub_types,
    list_sort(ARRAY(SELECT DISTINCT alt FROM current_alt r WHERE r.pmid = c.pmid)) AS alt_ids
FROM citations c
