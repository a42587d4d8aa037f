-- The raw slots with empty text as null and their times typed.
SELECT nullif(schedule_id, '') AS schedule_id,
       nullif(tenant, '') AS tenant,
       nullif(channel_id, '') AS channel_id,
       nullif(program_id, '') AS program_id,
       CASE WHEN regexp_full_match(trim(broadcast_start, ' '), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
             AND NOT starts_with(trim(broadcast_start, ' '), '0000')
            THEN try_cast(left(trim(broadcast_start, ' '), 19) AS TIMESTAMP) END AS broadcast_start_ts,
       CASE WHEN regexp_full_match(trim(broadcast_end, ' '), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
             AND NOT starts_with(trim(broadcast_end, ' '), '0000')
            THEN try_cast(left(trim(broadcast_end, ' '), 19) AS TIMESTAMP) END AS broadcast_end_ts,
       load_date
FROM broadcast_schedule
