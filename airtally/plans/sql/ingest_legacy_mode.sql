-- The enriched dataset under the legacy policy.
-- uses: checked_events, staged_versions
WITH flagged AS (
    SELECT * REPLACE (event_id IS NOT NULL AND bool_or(has_schedule_match) OVER (PARTITION BY event_id)
                      AS has_schedule_match),
           date_diff('second', start_time_ts, end_time_ts) AS seconds
    FROM checked_events),
ended_versions AS (SELECT * FROM staged_versions WHERE is_plausible AND valid_to < '9999-12-31'),
measured AS (
    SELECT e.*, v.program_id, v.title, v.genre, v.program_duration_minutes,
           sign(seconds) * ((abs(seconds) * 100 + 30) // 60) AS minute_cents,
           nullif(program_duration_minutes, 0)::BIGINT AS minutes_long,
           least(10000, sign(minute_cents) * sign(minutes_long)
                 * ((200 * abs(minute_cents) + abs(minutes_long)) // (2 * abs(minutes_long)))) AS rate_cents
    FROM flagged e
    LEFT JOIN ended_versions v
      ON v.program_id = e.content_id AND e.start_time_ts BETWEEN v.valid_from AND v.valid_to
    WHERE trim(end_time, ' ') != ''
      AND (end_time < start_time) IS NOT TRUE
      AND (tenant IN ('swe', 'fin', 'nor')) IS NOT FALSE
      AND (event_type IS DISTINCT FROM 'linear' OR has_schedule_match))
SELECT event_id, user_id, content_id, tenant, event_type, device_type, start_time_ts, end_time_ts,
       has_schedule_match, program_id, title, genre, program_duration_minutes,
       minute_cents / 100 AS viewing_duration_minutes, rate_cents / 100 AS completion_rate
FROM measured
