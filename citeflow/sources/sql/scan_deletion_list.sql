SELECT line_text, count(*) AS n_lines, pmid
FROM deleted_pmids LEFT JOIN deleted ON pmid::VARCHAR = line_text
GROUP BY line_text, pmid
