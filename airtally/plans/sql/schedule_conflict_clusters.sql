-- Conflicting slots labelled by the least slot that overlaps lead to.
-- uses: schedule_overlap_report
WITH RECURSIVE links AS (
    SELECT DISTINCT tenant, channel_id, is_severe_overlap,
           unnest([schedule_id_1, schedule_id_2]) AS schedule_id, unnest([schedule_id_2, schedule_id_1]) AS neighbour
    FROM schedule_overlap_report),
reached (tenant, channel_id, schedule_id, origin) AS (
    SELECT tenant, channel_id, schedule_id, schedule_id FROM links
    UNION
    SELECT tenant, channel_id, neighbour, origin
    FROM reached JOIN links USING (tenant, channel_id, schedule_id) WHERE origin < neighbour),
labelled AS (SELECT tenant, channel_id, schedule_id, min(origin) AS cluster_id FROM reached GROUP BY ALL),
severity AS (SELECT tenant, channel_id, schedule_id, bool_or(is_severe_overlap) AS severe FROM links GROUP BY ALL)
SELECT tenant, channel_id, schedule_id, cluster_id,
       count(*) OVER incident AS cluster_size, bool_or(severe) OVER incident AS has_severe
FROM labelled JOIN severity USING (tenant, channel_id, schedule_id)
WINDOW incident AS (PARTITION BY tenant, channel_id, cluster_id)
