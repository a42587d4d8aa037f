-- Programs labelled by the least program that strong links lead to.
-- uses: program_coviewing
WITH RECURSIVE links AS (
    SELECT unnest([content_id_1, content_id_2]) AS content_id, unnest([content_id_2, content_id_1]) AS neighbour
    FROM program_coviewing WHERE 5 * shared_viewers >= viewers_1 + viewers_2 - shared_viewers),
reached (content_id, origin) AS (
    SELECT content_id, content_id FROM program_audiences
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (content_id) WHERE origin < neighbour)
SELECT content_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY content_id
