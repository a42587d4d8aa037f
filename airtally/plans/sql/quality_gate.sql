-- The three checks of the gate.
-- uses: event_counts, schedule_overlap_report, current_program_metadata
WITH checks AS (
    SELECT 'invalid_ratio' AS check_name, invalid_events / nullif(total_events_processed, 0) AS observed,
           0.05::DOUBLE AS threshold, (observed <= threshold) IS TRUE AS passed
    FROM event_counts
    UNION ALL
    SELECT 'severe_overlaps', count(*), 1, count(*) < 1 FROM schedule_overlap_report WHERE is_severe_overlap
    UNION ALL
    SELECT 'metadata_completeness',
           count(*) FILTER (trim(program_title, ' ') != '' AND trim(genre, ' ') != ''
                            AND program_duration_minutes > 0) / nullif(count(*), 0) AS observed,
           0.99, (observed >= 0.99) IS TRUE
    FROM current_program_metadata)
SELECT *, bool_and(passed) OVER () AS gate_passed FROM checks
