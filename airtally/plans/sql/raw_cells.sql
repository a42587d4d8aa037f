-- Every text value of the raw tables, numbered by row.
SELECT 'viewing_events' AS table_name, row_no, column_name, nullif(cell, '') AS cell
FROM (SELECT * EXCLUDE (load_date), row_number() OVER () AS row_no FROM viewing_events)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'broadcast_schedule' AS table_name, row_no, column_name, nullif(cell, '') AS cell
FROM (SELECT * EXCLUDE (load_date), row_number() OVER () AS row_no FROM broadcast_schedule)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'program_metadata' AS table_name, row_no, column_name, nullif(cell, '') AS cell
FROM (SELECT *, row_number() OVER () AS row_no FROM program_metadata)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'program_snapshots' AS table_name, row_no, column_name, nullif(cell, '') AS cell
FROM (SELECT * EXCLUDE (load_date), row_number() OVER () AS row_no FROM program_snapshots)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
