SELECT * EXCLUDE (line_id) FROM current_info
