-- The staged slots.
-- uses: staged_slots
SELECT * EXCLUDE (load_date) FROM staged_slots
