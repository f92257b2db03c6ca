SELECT row_number() OVER (ORDER BY file_name, line_no) AS tx_rowid,
       * EXCLUDE (file_name, line_no, first_bad, raw_text, reason)
FROM $judged_lines
WHERE reason IS NULL
