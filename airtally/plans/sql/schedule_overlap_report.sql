-- Every pair of schedule rows that overlap on a channel.
-- uses: staged_slots
SELECT tenant, channel_id, one.schedule_id AS schedule_id_1, other.schedule_id AS schedule_id_2,
       greatest(one.broadcast_start_ts, other.broadcast_start_ts) AS overlap_start,
       least(one.broadcast_end_ts, other.broadcast_end_ts) AS overlap_end,
       round(date_diff('second', overlap_start, overlap_end) * 100 / 60) / 100 AS overlap_minutes,
       overlap_minutes > 10 AS is_severe_overlap
FROM staged_slots one JOIN staged_slots other USING (tenant, channel_id)
WHERE one.schedule_id < other.schedule_id
  AND one.broadcast_start_ts < other.broadcast_end_ts
  AND other.broadcast_start_ts < one.broadcast_end_ts
