-- Whether each of the seven audits passed.
-- uses: warehouse_audit_suite
SELECT test_name, count(event_id) AS offending_rows, offending_rows = 0 AS passed
FROM (SELECT 'TEST_' || test_no || '_FAIL' AS test_name FROM generate_series(1, 7) tests (test_no))
LEFT JOIN warehouse_audit_suite USING (test_name)
GROUP BY test_name
