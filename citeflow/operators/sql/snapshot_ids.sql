SELECT * FROM current_alt
