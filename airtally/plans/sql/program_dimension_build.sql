-- The dimension with a version per program and snapshot day.
-- uses: daily_snapshots
SELECT md5(length(program_id) || ':' || program_id || '|10:' || snapshot_date) AS program_sk,
       program_id, program_title, genre, program_duration_minutes,
       snapshot_date::VARCHAR AS valid_from,
       coalesce((lead(snapshot_date) OVER days - 1)::VARCHAR, '9999-12-31') AS valid_to,
       lead(snapshot_date) OVER days IS NULL AS is_current,
       md5(concat_ws('|', program_title, genre, program_duration_minutes)) AS row_hash
FROM daily_snapshots
WINDOW days AS (PARTITION BY program_id ORDER BY snapshot_date)
