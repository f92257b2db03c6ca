-- Every data line with its typed values, and the reason if it is rejected.
WITH lines AS (SELECT * FROM $split_lines JOIN $export_headers USING (file_name) WHERE NOT is_header),
cells AS (
    SELECT file_name, line_no, name, list_position(names, name) AS position,
           -- The markers that stand for a missing value.
           CASE WHEN fields[position] NOT IN (
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
               '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
           ) THEN fields[position] END AS text
    FROM (SELECT *, unnest(list_distinct(names)) AS name FROM lines)
),
numbers AS (
    SELECT *,
           if(regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
              try_cast(text AS DOUBLE), NULL) AS number,
           text IS NOT NULL AND NOT coalesce(CASE
               WHEN name = 'step' THEN number = floor(number) AND abs(number) < 2 ^ 63
               WHEN name = 'isfraud' THEN number = floor(number) AND number BETWEEN -(2 ^ 31) AND 2 ^ 31 - 1
               WHEN name IN ('amount', 'oldbalanceorg', 'newbalanceorig', 'oldbalancedest', 'newbalancedest')
                   THEN isfinite(number)
               ELSE true
           END, false) AS is_bad
    FROM cells
),
typed AS (
    SELECT file_name, line_no, arg_min(name, position) FILTER (is_bad) AS first_bad,
           try_cast(max(number) FILTER (name = 'step') AS BIGINT) AS step,
           max(text) FILTER (name = 'type') AS type,
           max(number) FILTER (name = 'amount') AS amount,
           max(text) FILTER (name = 'nameorig') AS nameorig,
           max(number) FILTER (name = 'oldbalanceorg') AS oldbalanceorg,
           max(number) FILTER (name = 'newbalanceorig') AS newbalanceorig,
           max(text) FILTER (name = 'namedest') AS namedest,
           max(number) FILTER (name = 'oldbalancedest') AS oldbalancedest,
           max(number) FILTER (name = 'newbalancedest') AS newbalancedest,
           try_cast(max(number) FILTER (name = 'isfraud') AS INTEGER) AS isfraud,
           max(text) FILTER (name = 'memo') AS memo
    FROM numbers
    GROUP BY file_name, line_no
)
SELECT typed.*, raw_text,
       CASE WHEN fields IS NULL THEN 'BAD_QUOTING'
            WHEN len(fields) > len(names) THEN 'TOO_MANY_FIELDS'
            WHEN first_bad IS NOT NULL THEN 'BAD_NUMBER' END AS reason
FROM lines JOIN typed USING (file_name, line_no)
