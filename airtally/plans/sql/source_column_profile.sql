-- A profile of every text column of the raw tables that have rows.
-- uses: raw_cells
WITH counted AS (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS copies FROM raw_cells)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count, count(DISTINCT cell) AS distinct_count,
       max(length(cell))::INTEGER AS max_length, first(cell ORDER BY copies DESC, cell) AS top_value,
       max(copies) AS top_count
FROM counted
GROUP BY table_name, column_name
