-- The distinct raw events.
-- uses: staged_events
SELECT DISTINCT event_id, user_id, content_id, tenant, event_type, start_time, end_time, device_type
FROM staged_events
