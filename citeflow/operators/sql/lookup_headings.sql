SELECT key_kind, key_value, pmid, pmcid, coalesce(bool_or(mesh_major = 'Y' OR qual_major = 'Y'), false) AS is_major
FROM (SELECT DISTINCT key_kind, key_value FROM requests WHERE key_kind IN ('mesh', 'qual') AND key_value <> '')
JOIN current_mesh ON key_value = CASE key_kind WHEN 'mesh' THEN mesh ELSE qual END
GROUP BY key_kind, key_value, pmid, pmcid
