-- Every record line of the re-sent files, with its status and fields.
WITH good_files AS (
    SELECT file_name, true AS has_header FROM event_csv_lines
    WHERE line_no = 1
      AND line_text = 'event_id,user_id,content_id,tenant,event_type,start_time,end_time,device_type'),
checked AS (
    SELECT file_name, line_no,
           CASE WHEN has_header IS NULL THEN 'BAD_HEADER'
                WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){8}') THEN 'OK'
                ELSE 'MALFORMED' END AS status,
           CASE WHEN status = 'OK' THEN [
               nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),', 1)] END AS fields
    FROM event_csv_lines LEFT JOIN good_files USING (file_name)
    WHERE line_no > 1 AND trim(line_text, ' ') != '')
SELECT file_name, line_no, status,
       fields[1] AS event_id, fields[2] AS user_id, fields[3] AS content_id, fields[4] AS tenant,
       fields[5] AS event_type, fields[6] AS start_time, fields[7] AS end_time, fields[8] AS device_type
FROM checked
