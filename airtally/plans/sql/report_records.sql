-- The records of the runs without a corrupt file, with their order.
-- uses: report_files
SELECT run_id, file_name, generate_subscripts(records, 1) AS place, unnest(records) AS record
FROM report_files
WHERE run_id NOT IN (SELECT run_id FROM report_files WHERE is_corrupt)
