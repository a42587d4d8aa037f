-- The raw events with empty text as null and their times typed.
SELECT nullif(event_id, '') AS event_id,
       nullif(user_id, '') AS user_id,
       nullif(content_id, '') AS content_id,
       nullif(tenant, '') AS tenant,
       nullif(event_type, '') AS event_type,
       nullif(start_time, '') AS start_time,
       nullif(end_time, '') AS end_time,
       nullif(device_type, '') AS device_type,
       CASE WHEN regexp_full_match(trim(start_time, ' '), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
             AND NOT starts_with(trim(start_time, ' '), '0000')
            THEN try_cast(left(trim(start_time, ' '), 19) AS TIMESTAMP) END AS start_time_ts,
       CASE WHEN regexp_full_match(trim(end_time, ' '), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
             AND NOT starts_with(trim(end_time, ' '), '0000')
            THEN try_cast(left(trim(end_time, ' '), 19) AS TIMESTAMP) END AS end_time_ts,
       load_date
FROM viewing_events
