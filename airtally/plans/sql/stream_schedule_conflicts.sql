-- The drained stream equals the batch result.
-- uses: schedule_overlap_report
SELECT * FROM schedule_overlap_report
