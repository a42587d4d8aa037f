-- Validation failures per day, tenant and reason.
-- uses: checked_events
SELECT start_time_ts::DATE AS event_day, tenant, count(*) AS events,
       count(*) FILTER (NOT is_valid) AS invalid_events,
       count(*) FILTER (contains(validation_reason, 'MISSING_END_TIME')) AS missing_end_time,
       count(*) FILTER (contains(validation_reason, 'NEGATIVE_DURATION')) AS negative_duration,
       count(*) FILTER (contains(validation_reason, 'INVALID_TENANT')) AS invalid_tenant,
       count(*) FILTER (contains(validation_reason, 'NO_SCHEDULE_MATCH')) AS no_schedule_match,
       invalid_events / events AS invalid_ratio, invalid_ratio <= 0.05 AS passed
FROM checked_events
GROUP BY event_day, tenant
