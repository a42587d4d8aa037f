-- The report files that hold anything but JSON objects.
-- uses: report_files
SELECT run_id, file_name FROM report_files WHERE is_corrupt
