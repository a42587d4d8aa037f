-- The datasets that the daily run stores, and its status.
-- uses: event_counts, enriched_plays, quality_gate
WITH stored (dataset, task, row_count) AS (
    SELECT 'valid_events', 'ingest', valid_events FROM event_counts
    UNION ALL SELECT 'invalid_events', 'ingest', invalid_events FROM event_counts
    UNION ALL SELECT 'enriched_events', 'ingest', count(*) FROM enriched_plays
    UNION ALL SELECT 'validation_summary', 'ingest', count(*) FROM event_counts
    UNION ALL SELECT 'schedule_overlaps', 'overlaps', count(*) FROM schedule_overlap_report
    UNION ALL SELECT 'dim_program_metadata', 'dimension', count(*) FROM program_change_history
    UNION ALL SELECT 'quality_gate', 'gate', count(*) FROM quality_gate)
SELECT *, (SELECT if(bool_and(passed), 'SUCCEEDED', 'FAILED') FROM quality_gate) AS run_status FROM stored
