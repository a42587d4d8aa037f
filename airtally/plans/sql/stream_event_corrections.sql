-- The drained stream equals the batch result.
-- uses: upsert_event_corrections
SELECT * EXCLUDE (outcome) FROM upsert_event_corrections
