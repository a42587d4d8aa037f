-- Validation counts and alarms per tenant and hour.
-- uses: checked_events
SELECT tenant, date_trunc('hour', start_time_ts) AS hour_start, count(*) AS events,
       count(*) FILTER (NOT is_valid) AS invalid_events, invalid_events / events AS invalid_ratio,
       invalid_ratio > 0.05 AS alarm
FROM checked_events
GROUP BY tenant, hour_start
