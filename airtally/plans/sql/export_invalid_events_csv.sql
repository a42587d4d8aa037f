-- The invalid events as they were delivered, with their reasons.
-- uses: checked_events
SELECT event_id, user_id, content_id, tenant, event_type, start_time, end_time, device_type, validation_reason
FROM checked_events WHERE NOT is_valid
