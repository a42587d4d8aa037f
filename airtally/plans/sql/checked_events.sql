-- Every staged event with its schedule match and its reasons.
-- uses: staged_events, staged_slots
WITH matched AS (
    SELECT *, coalesce(event_type = 'linear', false) AND EXISTS (
        SELECT 1 FROM staged_slots s
        WHERE s.tenant = e.tenant AND s.program_id = e.content_id
          AND e.start_time_ts BETWEEN s.broadcast_start_ts AND s.broadcast_end_ts) AS has_schedule_match
    FROM staged_events e)
SELECT *,
       nullif(concat_ws(',',
           CASE WHEN end_time_ts IS NULL THEN 'MISSING_END_TIME' END,
           CASE WHEN end_time_ts < start_time_ts THEN 'NEGATIVE_DURATION' END,
           CASE WHEN tenant NOT IN ('swe', 'fin', 'nor') THEN 'INVALID_TENANT' END,
           CASE WHEN event_type = 'linear' AND NOT has_schedule_match THEN 'NO_SCHEDULE_MATCH' END
       ), '') AS validation_reason,
       validation_reason IS NULL AS is_valid
FROM matched
