-- The staged snapshots that name a program and a day.
-- uses: stage_program_snapshots
SELECT * FROM stage_program_snapshots WHERE program_id IS NOT NULL AND snapshot_date IS NOT NULL
