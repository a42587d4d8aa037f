-- Each load's cutoff and its on-time, late and undated events.
-- uses: staged_events
WITH cutoffs AS (
    SELECT load_date,
           (SELECT max(start_time_ts) FROM staged_events e WHERE e.load_date < loads.load_date)
               - INTERVAL 24 HOURS AS cutoff
    FROM (SELECT DISTINCT load_date FROM staged_events) loads)
SELECT load_date, cutoff, count(start_time_ts) FILTER ((start_time_ts < cutoff) IS NOT TRUE) AS on_time_events,
       count(*) FILTER (start_time_ts < cutoff) AS late_events,
       count(*) FILTER (start_time_ts IS NULL) AS undated_events
FROM staged_events JOIN cutoffs USING (load_date)
GROUP BY load_date, cutoff
