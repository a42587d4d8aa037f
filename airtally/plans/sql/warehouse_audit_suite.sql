-- Every archived play or fact that fails one of the seven audits.
WITH verdicts AS (
    SELECT v.*, f.schedule_matched FROM archived_events v LEFT JOIN archived_facts f USING (event_id)),
facts AS (
    SELECT *, date_diff('microsecond', start_time_ts, end_time_ts)::HUGEINT AS micros,
           (viewing_duration_minutes::DECIMAL(30, 2) * 100)::HUGEINT AS watched,
           nullif((program_duration_minutes::DECIMAL(30, 2) * 100)::HUGEINT, 0) AS whole,
           (sign(micros) * ((abs(micros) + 300000) // 600000))::BIGINT * 0.01 AS right_minutes,
           least(10000, sign(watched) * sign(whole)
                 * ((20000 * abs(watched) + abs(whole)) // (2 * abs(whole))))::BIGINT * 0.01 AS right_rate
    FROM archived_facts),
tests AS (
    SELECT event_id, unnest([1, 2, 3, 4]) AS test_no, NULL AS stored_value, NULL AS expected_value,
           unnest([contains(validation_reason, 'MISSING_END_TIME') AND end_time_ts IS NOT NULL,
                   contains(validation_reason, 'NEGATIVE_DURATION') AND start_time_ts <= end_time_ts,
                   contains(validation_reason, 'INVALID_TENANT') AND tenant IN ('swe', 'fin', 'nor'),
                   contains(validation_reason, 'NO_SCHEDULE_MATCH') AND schedule_matched]) AS fails
    FROM verdicts
    UNION ALL
    SELECT event_id, unnest([5, 6, 7]), unnest([NULL, viewing_duration_minutes, completion_rate]),
           unnest([NULL, right_minutes, right_rate]),
           unnest([program_id IS NOT NULL AND (start_time_ts < valid_from_ts OR start_time_ts >= valid_to_ts),
                   viewing_duration_minutes != right_minutes, completion_rate != right_rate])
    FROM facts)
SELECT 'TEST_' || test_no || '_FAIL' AS test_name, event_id,
       stored_value::DECIMAL(18, 2) AS stored_value, expected_value::DECIMAL(18, 2) AS expected_value
FROM tests
WHERE fails
