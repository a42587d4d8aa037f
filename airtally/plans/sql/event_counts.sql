-- The numbers of all, valid and invalid events.
-- uses: checked_events
SELECT count(*) AS total_events_processed,
       count(*) FILTER (is_valid) AS valid_events,
       count(*) FILTER (NOT is_valid) AS invalid_events
FROM checked_events
