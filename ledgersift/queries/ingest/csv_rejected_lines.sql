SELECT file_name, line_no, reason, if(reason = 'BAD_NUMBER', first_bad, NULL) AS bad_column, raw_text AS line_text
FROM $judged_lines
WHERE reason IS NOT NULL
