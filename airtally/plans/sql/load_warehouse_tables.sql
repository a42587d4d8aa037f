-- The enriched events that the primary key admits.
-- uses: enriched_plays
WITH conformed AS (
    SELECT DISTINCT event_id, user_id, content_id, tenant, device_type, event_type, start_time_ts, end_time_ts,
           has_schedule_match AS schedule_matched, program_id, title, genre,
           program_duration_minutes::DECIMAL(18, 2) AS program_duration_minutes,
           valid_from::TIMESTAMP::VARCHAR AS valid_from_ts, valid_to::TIMESTAMP::VARCHAR AS valid_to_ts,
           (minute_cents * 0.01)::DECIMAL(18, 2) AS viewing_duration_minutes,
           (rate_cents * 0.01)::DECIMAL(18, 2) AS completion_rate
    FROM enriched_plays)
SELECT * FROM conformed WHERE event_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY event_id) = 1
