-- The staged events in UTC, with the reasons that need no schedule.
-- uses: staged_events
WITH moved AS (
    SELECT * REPLACE (timezone('UTC', timezone('Europe/Vilnius', start_time_ts)) AS start_time_ts,
                      timezone('UTC', timezone('Europe/Vilnius', end_time_ts)) AS end_time_ts)
    FROM staged_events)
SELECT *, date_diff('second', start_time_ts, end_time_ts) AS seconds,
       nullif(concat_ws(',',
           CASE WHEN end_time_ts IS NULL THEN 'MISSING_END_TIME' END,
           CASE WHEN seconds < 0 THEN 'NEGATIVE_DURATION' END,
           CASE WHEN tenant NOT IN ('swe', 'fin', 'nor') THEN 'INVALID_TENANT' END
       ), '') AS validation_reason
FROM moved
