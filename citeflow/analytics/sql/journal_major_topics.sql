SELECT journal, (row_number() OVER (PARTITION BY journal ORDER BY count(DISTINCT pmid) DESC, mesh))::INT AS topic_no,
    mesh, count(DISTINCT pmid) AS n_citations
FROM citations JOIN current_mesh USING (pmid)
WHERE journal <> '' AND mesh <> '' AND 'Y' IN (mesh_major, qual_major)
GROUP BY journal, mesh
QUALIFY topic_no <= 5
