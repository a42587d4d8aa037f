-- The live viewing during each severe conflict.
-- uses: schedule_overlap_report, linear_channel_attribution
SELECT c.tenant, c.channel_id, schedule_id_1, schedule_id_2, overlap_start, overlap_end,
       count(start_time_ts) AS events, count(DISTINCT user_id) AS viewers,
       coalesce(sum(date_diff('second', greatest(start_time_ts, overlap_start), least(end_time_ts, overlap_end)))
                FILTER (start_time_ts IS NOT NULL), 0)::BIGINT AS affected_seconds
FROM (SELECT DISTINCT * FROM schedule_overlap_report WHERE is_severe_overlap) c
LEFT JOIN (SELECT * FROM linear_channel_attribution WHERE start_time_ts < end_time_ts) e
  ON e.tenant = c.tenant AND e.channel_id = c.channel_id
 AND start_time_ts < overlap_end AND overlap_start < end_time_ts
GROUP BY ALL
