-- The enriched dataset.
-- uses: enriched_plays
SELECT event_id, user_id, content_id, tenant, event_type, device_type, start_time_ts, end_time_ts,
       has_schedule_match, program_id, title, genre, program_duration_minutes,
       minute_cents / 100 AS viewing_duration_minutes, rate_cents / 100 AS completion_rate
FROM enriched_plays
