SELECT line_id, file_name, reason, line FROM judged_lines WHERE reason IS NOT NULL
