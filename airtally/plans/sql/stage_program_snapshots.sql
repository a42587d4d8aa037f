-- The raw snapshots with empty text as null and their length and day typed.
SELECT nullif(program_id, '') AS program_id,
       nullif(program_title, '') AS program_title,
       nullif(genre, '') AS genre,
       try_cast(regexp_extract(program_duration_minutes, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS program_duration_minutes,
       CASE WHEN regexp_full_match(trim(snapshot_date, ' '), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
             AND NOT starts_with(trim(snapshot_date, ' '), '0000')
            THEN try_cast(left(trim(snapshot_date, ' '), 19) AS TIMESTAMP) END::DATE AS snapshot_date,
       load_date
FROM program_snapshots
