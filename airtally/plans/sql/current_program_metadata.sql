-- The current version of every program.
-- uses: program_change_history
SELECT program_id, program_title, genre, program_duration_minutes
FROM program_change_history WHERE is_current
