SELECT DISTINCT key_kind, key_value, pmid, acc, title, pub_year
FROM (SELECT DISTINCT key_kind, key_value FROM requests WHERE key_kind IN ('acc', 'bank') AND key_value <> '')
JOIN current_acc ON acc <> '' AND key_value = CASE key_kind WHEN 'acc' THEN acc ELSE bank END
LEFT JOIN citations USING (pmid)
