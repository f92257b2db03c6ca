SELECT * EXCLUDE (line_no, first_bad, raw_text, reason) FROM $judged_lines WHERE reason IS NULL
