SELECT file_name, [lower(trim(field, ' ' || chr(9) || chr(160))) FOR field IN fields] AS names
FROM $split_lines
WHERE is_header
