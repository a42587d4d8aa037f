-- The drained stream equals the batch result.
-- uses: viewing_sessions
SELECT * FROM viewing_sessions
