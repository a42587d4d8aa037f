-- The warehouse fact table.
-- uses: warehouse_enrich_all_events
SELECT * EXCLUDE (validation_reason) FROM warehouse_enrich_all_events WHERE validation_reason IS NULL
