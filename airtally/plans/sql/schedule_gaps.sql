-- The stretches in which a channel has nothing scheduled.
-- uses: staged_slots
SELECT tenant, channel_id,
       max(broadcast_end_ts) OVER (PARTITION BY tenant, channel_id ORDER BY broadcast_start_ts
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start,
       broadcast_start_ts AS gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM staged_slots
WHERE tenant IS NOT NULL AND channel_id IS NOT NULL AND broadcast_start_ts < broadcast_end_ts
QUALIFY gap_start < gap_end
