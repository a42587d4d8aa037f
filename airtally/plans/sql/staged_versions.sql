-- The raw program versions typed, with whether their bounds are plausible.
WITH typed AS (
SELECT nullif(program_id, '') AS program_id,
       nullif(title, '') AS title,
       nullif(genre, '') AS genre,
       nullif(production_year, '') AS production_year,
       try_cast(regexp_extract(duration_minutes, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS program_duration_minutes,
       CASE WHEN regexp_full_match(trim(valid_from, ' '), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
             AND NOT starts_with(trim(valid_from, ' '), '0000')
            THEN try_cast(left(trim(valid_from, ' '), 19) AS TIMESTAMP) END::DATE AS valid_from,
       CASE WHEN regexp_full_match(trim(valid_to, ' '), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
             AND NOT starts_with(trim(valid_to, ' '), '0000')
            THEN try_cast(left(trim(valid_to, ' '), 19) AS TIMESTAMP) END::DATE AS valid_to
FROM program_metadata)
SELECT *,
       coalesce(valid_from BETWEEN '1900-01-01' AND '2100-01-01'
                AND (valid_to BETWEEN '1900-01-01' AND '2100-01-01' OR valid_to = '9999-12-31'),
                false) AS is_plausible
FROM typed
