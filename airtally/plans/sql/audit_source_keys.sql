-- The null and repeated keys of the raw tables.
-- uses: raw_cells
WITH keyed AS (
    SELECT table_name,
           max(cell) FILTER (column_name = CASE table_name WHEN 'viewing_events' THEN 'event_id'
               WHEN 'broadcast_schedule' THEN 'schedule_id' ELSE 'program_id' END) AS key_value,
           list(cell ORDER BY column_name) AS cells
    FROM raw_cells GROUP BY table_name, row_no)
SELECT table_name, if(key_value IS NULL, 'NULL_KEY', 'REPEATED_KEY') AS problem, key_value,
       count(*) AS row_count, count(DISTINCT cells) AS distinct_rows
FROM keyed
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1 AND table_name IN ('viewing_events', 'broadcast_schedule')
