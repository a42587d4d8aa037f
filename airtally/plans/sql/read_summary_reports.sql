-- The status, counts and verdict of each earlier run.
-- uses: report_files, report_records
WITH counts AS (
    SELECT run_id,
           coalesce(last(try_cast(record ->> 'total_events_processed' AS BIGINT) ORDER BY file_name, place)
               FILTER (json_type(record, 'total_events_processed') LIKE '%BIGINT'), 0) AS total_events_processed,
           coalesce(last(try_cast(record ->> 'valid_events' AS BIGINT) ORDER BY file_name, place)
               FILTER (json_type(record, 'valid_events') LIKE '%BIGINT'), 0) AS valid_events,
           coalesce(last(try_cast(record ->> 'invalid_events' AS BIGINT) ORDER BY file_name, place)
               FILTER (json_type(record, 'invalid_events') LIKE '%BIGINT'), 0) AS invalid_events
    FROM report_records GROUP BY run_id)
SELECT run_id,
       CASE WHEN run_id IN (SELECT run_id FROM report_files WHERE is_corrupt) THEN 'CORRUPT'
            WHEN valid_events IS NULL THEN 'NO_RECORDS' ELSE 'OK' END AS status,
       total_events_processed, valid_events, invalid_events,
       if(total_events_processed <= 0, 0, 100 * valid_events / total_events_processed) AS valid_percent,
       valid_events - invalid_events AS valid_minus_invalid,
       (total_events_processed > 0 AND invalid_events / total_events_processed <= 0.05) IS TRUE AS gate_passed
FROM (SELECT DISTINCT run_id FROM summary_files) LEFT JOIN counts USING (run_id)
