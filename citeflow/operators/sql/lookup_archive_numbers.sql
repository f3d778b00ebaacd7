SELECT pmcid, pmid, mesh, mesh_major, qual, qual_major
FROM current_mesh
WHERE pmcid IN (SELECT key_number FROM requests WHERE key_kind = 'pmcid')
