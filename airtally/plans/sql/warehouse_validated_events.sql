-- The warehouse view of checked events.
-- uses: utc_events
SELECT event_id, tenant, start_time_ts, end_time_ts, validation_reason FROM utc_events
