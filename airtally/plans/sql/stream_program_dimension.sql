-- The drained stream equals the batch result.
-- uses: program_change_history
SELECT * FROM program_change_history
