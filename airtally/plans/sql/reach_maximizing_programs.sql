-- Ten greedy picks per tenant, each adding the most viewers.
-- uses: valid_plays
WITH RECURSIVE audiences AS (
    SELECT tenant, content_id, list(DISTINCT user_id) AS viewers
    FROM valid_plays WHERE tenant IS NOT NULL AND content_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY tenant, content_id),
picks AS (
    SELECT tenant, 0 AS pick_number, NULL::VARCHAR AS content_id, 0::BIGINT AS added_viewers,
           []::VARCHAR[] AS reached, len(list_distinct(flatten(list(viewers)))) AS population
    FROM audiences GROUP BY tenant
    UNION ALL
    SELECT tenant, pick_number + 1, a.content_id, len(list_distinct(reached || viewers)) - len(reached) AS gain,
           list_distinct(reached || viewers), population
    FROM picks JOIN audiences a USING (tenant)
    WHERE pick_number < 10 AND gain > 0
    QUALIFY row_number() OVER (PARTITION BY tenant ORDER BY gain DESC, a.content_id) = 1)
SELECT tenant, pick_number, content_id, added_viewers, len(reached) AS reached_viewers,
       reached_viewers / population AS reached_share
FROM picks
WHERE pick_number > 0
