-- The JSON records in each report file of the earlier runs.
WITH split AS (
    SELECT run_id, file_name,
           [line FOR line IN string_split(file_text, chr(10)) IF NOT regexp_full_match(line, '\s*')] AS lines,
           CASE WHEN json_valid(file_text)
                THEN if(json_type(file_text) = 'ARRAY', json_extract(file_text, '$[*]'), [file_text::JSON])
                WHEN len([line FOR line IN lines IF NOT json_valid(line)]) = 0
                THEN [line::JSON FOR line IN lines] END AS records
    FROM summary_files
    WHERE file_name LIKE 'part-%.json')
SELECT run_id, file_name, records,
       coalesce(len([r FOR r IN records IF json_type(r) IS DISTINCT FROM 'OBJECT']) > 0, true) AS is_corrupt
FROM split
