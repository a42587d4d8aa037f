-- Conflicts per channel and day.
-- uses: schedule_overlap_report
SELECT tenant, channel_id, overlap_start::DATE AS conflict_day, count(*) AS overlap_pairs,
       count(*) FILTER (is_severe_overlap) AS severe_pairs,
       len(list_distinct(flatten(list([schedule_id_1, schedule_id_2])))) AS slots_involved,
       sum(round(overlap_minutes * 100)) / 100 AS total_overlap_minutes,
       max(overlap_minutes) AS worst_overlap_minutes
FROM schedule_overlap_report
GROUP BY tenant, channel_id, conflict_day
