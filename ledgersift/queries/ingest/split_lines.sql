-- The lines that are not blank, as lists of unquoted fields; the list is null if the quoting is broken.
SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
           if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
           FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS fields
FROM (
    SELECT file_name, line_no, line_text AS raw_text,
           if(line_no = min(line_no) OVER (PARTITION BY file_name), ltrim(line_text, chr(65279)), line_text)
               AS line_text
    FROM tx_csv_lines
    WHERE trim(line_text, ' ' || chr(9)) <> ''
)
