WITH files AS (
    SELECT file_name, count(*) AS total_lines, count(*) FILTER (trim(line_text, ' ' || chr(9)) = '') AS blank_lines,
           ['step', 'type', 'amount', 'nameorig', 'oldbalanceorg', 'newbalanceorig', 'namedest', 'oldbalancedest',
            'newbalancedest', 'isfraud', 'memo'] AS expected
    FROM tx_csv_lines
    GROUP BY file_name
),
fates AS (
    SELECT file_name, count(*) FILTER (reason IS NULL) AS loaded, count(reason) AS rejected,
           min(step) FILTER (reason IS NULL) AS min_step, max(step) FILTER (reason IS NULL) AS max_step
    FROM $judged_lines
    GROUP BY file_name
)
SELECT file_name,
       list_sort([name FOR name IN expected IF NOT list_contains(coalesce(names, []), name)]) AS missing_columns,
       list_sort([name FOR name IN list_distinct(coalesce(names, [])) IF NOT list_contains(expected, name)])
           AS extra_columns,
       total_lines, blank_lines, coalesce(loaded, 0) AS loaded_rows, coalesce(rejected, 0) AS rejected_lines,
       min_step, max_step
FROM files LEFT JOIN $export_headers USING (file_name) LEFT JOIN fates USING (file_name)
