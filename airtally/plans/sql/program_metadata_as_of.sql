-- The versions in force on one day.
-- uses: program_change_history
SELECT program_id, program_title, genre, program_duration_minutes, is_current
FROM program_change_history WHERE '2025-01-15' BETWEEN valid_from AND valid_to
