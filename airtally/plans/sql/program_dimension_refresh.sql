-- The compact dimension, compared with that of the first load.
-- uses: staged_snapshots, program_change_history
WITH first_load AS (
    SELECT * FROM staged_snapshots
    WHERE load_date <= '2025-03-15'
    QUALIFY row_number() OVER (
        PARTITION BY program_id, snapshot_date
        ORDER BY program_title DESC NULLS LAST, genre DESC NULLS LAST, program_duration_minutes DESC NULLS LAST) = 1),
changes AS (
    SELECT *, to_json([program_title, genre, program_duration_minutes::VARCHAR]) AS tracked
    FROM first_load
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY program_id ORDER BY snapshot_date)),
stored AS (
    SELECT md5(length(program_id) || ':' || program_id || '|10:' || snapshot_date) AS program_sk,
           program_id, program_title, genre, program_duration_minutes,
           snapshot_date::VARCHAR AS valid_from,
           coalesce((lead(snapshot_date) OVER days - 1)::VARCHAR, '9999-12-31') AS valid_to,
           lead(snapshot_date) OVER days IS NULL AS is_current
    FROM changes
    WINDOW days AS (PARTITION BY program_id ORDER BY snapshot_date))
SELECT now.*,
       CASE WHEN stored.program_sk IS NULL THEN 'inserted'
            WHEN to_json(now) = to_json(stored) THEN 'kept' ELSE 'updated' END AS outcome
FROM program_change_history now LEFT JOIN stored ON stored.program_sk = now.program_sk
