-- The staging view of the events.
-- uses: staged_events
SELECT * EXCLUDE (load_date) FROM staged_events
