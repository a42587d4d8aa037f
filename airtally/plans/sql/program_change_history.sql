-- The dimension with a version per change.
-- uses: daily_snapshots
WITH changes AS (
    SELECT *, to_json([program_title, genre, program_duration_minutes::VARCHAR]) AS tracked
    FROM daily_snapshots
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY program_id ORDER BY snapshot_date))
SELECT md5(length(program_id) || ':' || program_id || '|10:' || snapshot_date) AS program_sk,
       program_id, program_title, genre, program_duration_minutes,
       snapshot_date::VARCHAR AS valid_from,
       coalesce((lead(snapshot_date) OVER days - 1)::VARCHAR, '9999-12-31') AS valid_to,
       lead(snapshot_date) OVER days IS NULL AS is_current
FROM changes
WINDOW days AS (PARTITION BY program_id ORDER BY snapshot_date)
