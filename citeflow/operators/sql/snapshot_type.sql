SELECT * FROM current_type
