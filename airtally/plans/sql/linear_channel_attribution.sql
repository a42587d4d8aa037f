-- Each valid linear event with its chosen slot.
-- uses: valid_plays
SELECT event_id, user_id, e.tenant, content_id, start_time_ts, end_time_ts, schedule_id, channel_id,
       broadcast_start_ts, count(*) OVER (PARTITION BY play_no) AS matching_slots
FROM valid_plays e
JOIN staged_slots s ON s.tenant = e.tenant AND s.program_id = e.content_id
 AND e.start_time_ts BETWEEN s.broadcast_start_ts AND s.broadcast_end_ts
WHERE event_type = 'linear'
QUALIFY row_number() OVER (
    PARTITION BY play_no ORDER BY broadcast_start_ts DESC, schedule_id NULLS LAST, channel_id NULLS LAST) = 1
