-- The greatest snapshot of each program and day.
-- uses: staged_snapshots
SELECT * EXCLUDE (load_date)
FROM staged_snapshots
QUALIFY row_number() OVER (
    PARTITION BY program_id, snapshot_date
    ORDER BY program_title DESC NULLS LAST, genre DESC NULLS LAST, program_duration_minutes DESC NULLS LAST) = 1
