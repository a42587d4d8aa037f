-- The valid events, each with a row number, its day and its length.
-- uses: checked_events
SELECT *, row_number() OVER () AS play_no, start_time_ts::DATE AS event_day,
       date_diff('second', start_time_ts, end_time_ts) AS seconds
FROM checked_events
WHERE is_valid
