-- The valid linear events whose slots were all loaded after them.
-- uses: valid_plays
SELECT event_id, e.tenant, content_id, start_time_ts, e.load_date AS quarantined_on,
       min(s.load_date) AS released_on, (released_on - e.load_date)::INTEGER AS days_held
FROM valid_plays e
JOIN staged_slots s ON s.tenant = e.tenant AND s.program_id = e.content_id
 AND e.start_time_ts BETWEEN s.broadcast_start_ts AND s.broadcast_end_ts
WHERE event_type = 'linear'
GROUP BY play_no, event_id, e.tenant, content_id, start_time_ts, e.load_date
HAVING days_held > 0
