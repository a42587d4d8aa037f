-- Every event under the warehouse policy, with measures in whole hundredths.
-- uses: utc_events, warehouse_schedule_matches, staged_versions
SELECT e.*, v.program_id, v.title, v.genre, v.program_duration_minutes,
       (event_id IN (SELECT event_id FROM warehouse_schedule_matches)) IS TRUE AS has_schedule_match,
       sign(seconds) * ((abs(seconds) * 100 + 30) // 60) AS minute_cents,
       nullif(program_duration_minutes, 0)::BIGINT * 60 AS seconds_long,
       least(10000, sign(seconds) * sign(seconds_long)
             * ((20000 * abs(seconds) + abs(seconds_long)) // (2 * abs(seconds_long)))) AS rate_cents
FROM utc_events e
LEFT JOIN staged_versions v
  ON v.program_id = e.content_id
 AND v.valid_from <= start_time_ts::DATE AND start_time_ts::DATE < v.valid_to
