-- Each viewer's runs of plays without more than thirty idle minutes.
-- uses: valid_plays
WITH pauses AS (
    SELECT *, date_diff('second', max(end_time_ts) OVER (
        PARTITION BY user_id ORDER BY start_time_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        start_time_ts) AS idle
    FROM valid_plays WHERE user_id IS NOT NULL AND start_time_ts IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (idle > 1800) OVER (PARTITION BY user_id ORDER BY start_time_ts) AS sitting FROM pauses)
SELECT user_id, min(start_time_ts) AS session_start, max(end_time_ts) AS session_end, count(*) AS events,
       count(DISTINCT content_id) AS programs, sum(seconds)::BIGINT AS watched_seconds
FROM numbered
GROUP BY user_id, sitting
