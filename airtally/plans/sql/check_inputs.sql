-- Whether each delivered table is empty.
SELECT 'viewing_events' AS input, count(*) = 0 AS is_empty FROM viewing_events
UNION ALL SELECT 'broadcast_schedule', count(*) = 0 FROM broadcast_schedule
UNION ALL SELECT 'program_metadata', count(*) = 0 FROM program_metadata
UNION ALL SELECT 'program_snapshots', count(*) = 0 FROM program_snapshots
