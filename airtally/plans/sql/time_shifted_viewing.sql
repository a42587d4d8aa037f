-- Catch-up and start-over viewing by the days since the latest airing.
-- uses: valid_plays
WITH delays AS (
    SELECT *, event_day - (
        SELECT max(broadcast_start_ts)::DATE FROM staged_slots s
        WHERE s.tenant = e.tenant AND s.program_id = e.content_id AND broadcast_start_ts <= start_time_ts) AS delay
    FROM valid_plays e
    WHERE event_type IN ('catchup', 'startover')
      AND tenant IS NOT NULL AND content_id IS NOT NULL AND start_time_ts IS NOT NULL)
SELECT tenant, content_id, event_type,
       CASE WHEN delay = 0 THEN 'SAME_DAY' WHEN delay <= 7 THEN 'WITHIN_WEEK'
            WHEN delay > 7 THEN 'LATER' ELSE 'NOT_AIRED' END AS delay_band,
       count(*) AS events, sum(seconds)::BIGINT AS watched_seconds
FROM delays
GROUP BY ALL
