-- Every pair of a linear event and a slot that it matches.
-- uses: staged_events, staged_slots
SELECT event_id, e.tenant, content_id, start_time_ts, schedule_id, channel_id, broadcast_start_ts, broadcast_end_ts
FROM staged_events e
JOIN staged_slots s ON s.tenant = e.tenant AND s.program_id = e.content_id
 AND e.start_time_ts BETWEEN s.broadcast_start_ts AND s.broadcast_end_ts
WHERE event_type = 'linear'
