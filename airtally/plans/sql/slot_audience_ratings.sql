-- The live ratings of every airing.
-- uses: linear_channel_attribution
WITH airings AS (
    SELECT tenant, channel_id, program_id, broadcast_start_ts, max(broadcast_end_ts) AS broadcast_end_ts
    FROM staged_slots
    WHERE tenant IS NOT NULL AND channel_id IS NOT NULL AND program_id IS NOT NULL
      AND broadcast_start_ts < staged_slots.broadcast_end_ts
    GROUP BY ALL),
plays AS (SELECT *, content_id AS program_id FROM linear_channel_attribution)
SELECT tenant, channel_id, program_id, broadcast_start_ts, broadcast_end_ts, count(DISTINCT user_id) AS viewers,
       sum(greatest(0, date_diff('second', start_time_ts, least(end_time_ts, broadcast_end_ts))))::BIGINT
           AS watched_seconds,
       watched_seconds / date_diff('second', broadcast_start_ts, broadcast_end_ts) AS average_audience
FROM airings LEFT JOIN plays USING (tenant, channel_id, program_id, broadcast_start_ts)
GROUP BY tenant, channel_id, program_id, broadcast_start_ts, broadcast_end_ts
