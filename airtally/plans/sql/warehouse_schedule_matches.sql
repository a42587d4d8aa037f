-- The ids of the linear events that start inside a slot, its end excluded.
-- uses: utc_events, staged_slots
SELECT DISTINCT event_id
FROM utc_events e
WHERE event_id IS NOT NULL AND event_type = 'linear' AND EXISTS (
    SELECT 1 FROM staged_slots s
    WHERE s.tenant = e.tenant AND s.program_id = e.content_id
      AND timezone('UTC', timezone('Europe/Vilnius', broadcast_start_ts)) <= start_time_ts
      AND start_time_ts < timezone('UTC', timezone('Europe/Vilnius', broadcast_end_ts)))
