-- The run summary, with one row per top program.
-- uses: top_programs, event_counts
SELECT t.*, c.* FROM event_counts c LEFT JOIN top_programs t ON true
