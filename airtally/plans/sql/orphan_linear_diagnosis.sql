-- Each unmatched linear event with the nearest airing of its program.
-- uses: checked_events, staged_slots
WITH orphans AS (
    SELECT *, row_number() OVER () AS row_no FROM checked_events
    WHERE contains(validation_reason, 'NO_SCHEDULE_MATCH')),
nearest AS (
    SELECT e.*, s.schedule_id,
           date_diff('second', if(start_time_ts < broadcast_start_ts, broadcast_start_ts, broadcast_end_ts),
                     start_time_ts) AS offset_seconds
    FROM orphans e
    LEFT JOIN (SELECT * FROM staged_slots WHERE broadcast_start_ts <= broadcast_end_ts) s
      ON s.tenant = e.tenant AND s.program_id = e.content_id
    QUALIFY row_number() OVER (
        PARTITION BY row_no ORDER BY abs(offset_seconds), broadcast_start_ts, schedule_id NULLS LAST) = 1)
SELECT event_id, tenant, content_id, start_time_ts,
       CASE WHEN start_time_ts IS NULL THEN 'NO_START' WHEN offset_seconds IS NULL THEN 'NEVER_AIRED'
            WHEN offset_seconds < 0 THEN 'TOO_EARLY' ELSE 'TOO_LATE' END AS cause,
       CASE WHEN offset_seconds IS NOT NULL THEN schedule_id END AS nearest_schedule_id, offset_seconds
FROM nearest
