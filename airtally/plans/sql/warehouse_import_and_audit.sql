-- The imported and derived tables with their rejected rows. Sound tables fail only the strict test.
WITH events AS (SELECT DISTINCT nullif(COLUMNS(* EXCLUDE (load_date)), '') FROM viewing_events),
slots AS (SELECT DISTINCT nullif(COLUMNS(* EXCLUDE (load_date)), '') FROM broadcast_schedule)
FROM (
    WITH viewing_events AS (
        SELECT *, NULL AS load_date FROM events QUALIFY count(event_id) OVER (PARTITION BY event_id) = 1),
    broadcast_schedule AS (
        SELECT *, NULL AS load_date FROM slots QUALIFY count(schedule_id) OVER (PARTITION BY schedule_id) = 1),
    valid AS (SELECT count(*) AS plays FROM {valid_plays}),
    offered AS (
        SELECT DISTINCT event_id, program_id, title, genre, program_duration_minutes, valid_from, valid_to
        FROM {enriched_plays}),
    facts AS (
        SELECT count(*) AS loaded, count(*) FILTER (start_time_ts >= valid_to_ts::TIMESTAMP) AS on_last_day
        FROM {load_warehouse_tables})
    SELECT 'viewing_events' AS item, count(*) AS row_count, (SELECT count(*) FROM events) - count(*) AS flagged_rows
    FROM viewing_events
    UNION ALL SELECT 'broadcast_schedule', count(*), (SELECT count(*) FROM slots) - count(*) FROM broadcast_schedule
    UNION ALL SELECT 'program_metadata', count(*), 0 FROM program_metadata
    UNION ALL SELECT 'program_snapshots', count(*), 0 FROM program_snapshots
    UNION ALL SELECT 'schedule_overlaps', count(*), 0 FROM {schedule_overlap_report}
    UNION ALL SELECT 'dim_program_metadata', count(*), 0 FROM {program_change_history}
    UNION ALL SELECT unnest(['valid_events', 'TEST_1', 'TEST_2', 'TEST_3', 'TEST_4']), plays, 0 FROM valid
    UNION ALL SELECT 'enriched_events', loaded, (SELECT count(*) FROM offered) - loaded FROM facts
    UNION ALL SELECT unnest(['TEST_5', 'TEST_6', 'TEST_7']), loaded, 0 FROM facts
    UNION ALL SELECT 'TEST_5_STRICT', loaded, on_last_day FROM facts)
