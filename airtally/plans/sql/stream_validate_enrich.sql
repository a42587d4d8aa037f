-- The drained stream equals the batch result.
-- uses: ingest_validate_enrich
SELECT * FROM ingest_validate_enrich
