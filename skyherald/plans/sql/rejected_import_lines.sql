SELECT line_id, file_name, line, reason FROM $judged_lines WHERE reason IS NOT NULL
