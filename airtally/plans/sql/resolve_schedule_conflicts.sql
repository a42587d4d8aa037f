-- The slot on air on each channel at every scheduled moment.
-- uses: staged_slots
WITH slots AS (SELECT * FROM staged_slots WHERE schedule_id IS NOT NULL AND broadcast_start_ts < broadcast_end_ts),
moments AS (SELECT DISTINCT tenant, channel_id, unnest([broadcast_start_ts, broadcast_end_ts]) AS moment FROM slots),
pieces AS (SELECT *, lead(moment) OVER (PARTITION BY tenant, channel_id ORDER BY moment) AS piece_end FROM moments),
on_air AS (
    SELECT tenant, channel_id, moment, piece_end, schedule_id, program_id
    FROM pieces JOIN slots USING (tenant, channel_id)
    WHERE broadcast_start_ts <= moment AND moment < broadcast_end_ts
    QUALIFY row_number() OVER (PARTITION BY tenant, channel_id, moment
                               ORDER BY broadcast_start_ts DESC, schedule_id, program_id NULLS LAST) = 1),
openings AS (
    SELECT *, CASE WHEN moment IS DISTINCT FROM lag(piece_end) OVER same_slot THEN moment END AS opening
    FROM on_air
    WINDOW same_slot AS (PARTITION BY tenant, channel_id, schedule_id, program_id ORDER BY moment)),
labelled AS (
    SELECT *, max(opening) OVER (PARTITION BY tenant, channel_id ORDER BY moment) AS segment_start FROM openings)
SELECT tenant, channel_id, segment_start, max(piece_end) AS segment_end, schedule_id, program_id
FROM labelled
GROUP BY ALL
