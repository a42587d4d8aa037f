-- Every event with its verdict.
-- uses: checked_events
SELECT event_id, user_id, content_id, tenant, event_type, device_type, start_time_ts, end_time_ts,
       has_schedule_match, validation_reason, is_valid
FROM checked_events
