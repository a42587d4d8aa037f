-- The daily dimension of the first load, plus the later versions past its last day.
-- uses: staged_snapshots, program_dimension_build
WITH first_load AS (
    SELECT * FROM staged_snapshots
    WHERE load_date <= '2025-03-15'
    QUALIFY row_number() OVER (
        PARTITION BY program_id, snapshot_date
        ORDER BY program_title DESC NULLS LAST, genre DESC NULLS LAST, program_duration_minutes DESC NULLS LAST) = 1),
stored AS (
    SELECT md5(length(program_id) || ':' || program_id || '|10:' || snapshot_date) AS program_sk,
           program_id, program_title, genre, program_duration_minutes,
           snapshot_date::VARCHAR AS valid_from,
           coalesce((lead(snapshot_date) OVER days - 1)::VARCHAR, '9999-12-31') AS valid_to,
           lead(snapshot_date) OVER days IS NULL AS is_current
    FROM first_load
    WINDOW days AS (PARTITION BY program_id ORDER BY snapshot_date))
SELECT *, false AS from_delta FROM stored
UNION ALL
SELECT * EXCLUDE (row_hash), true FROM program_dimension_build
WHERE valid_from > (SELECT max(valid_from) FROM stored)
