-- Twenty steps of weighted PageRank over the moves between programs.
-- uses: valid_plays
WITH RECURSIVE plays AS (
    SELECT DISTINCT user_id, start_time_ts, end_time_ts, content_id
    FROM valid_plays WHERE user_id IS NOT NULL AND content_id IS NOT NULL AND start_time_ts IS NOT NULL),
moves AS (
    SELECT lag(content_id) OVER viewer AS source, content_id AS target
    FROM plays
    WINDOW viewer AS (PARTITION BY user_id ORDER BY start_time_ts, end_time_ts, content_id)
    QUALIFY source != target AND date_diff('second', lag(end_time_ts) OVER viewer, start_time_ts) <= 1800),
programs AS (
    SELECT content_id, count(*) FILTER (arrives) AS moves_in, count(*) FILTER (NOT arrives) AS moves_out,
           count(*) OVER () AS n
    FROM (SELECT unnest([source, target]) AS content_id, unnest([false, true]) AS arrives FROM moves)
    GROUP BY content_id),
ranks AS (
    SELECT *, 0 AS step, 1 / n AS flow_rank FROM programs
    UNION ALL
    SELECT content_id, moves_in, moves_out, n, step + 1,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(moves_out = 0, flow_rank, 0)) OVER () / n)
    FROM ranks
    LEFT JOIN (SELECT target AS content_id, sum(flow_rank / moves_out) AS received
               FROM moves JOIN ranks ON ranks.content_id = source GROUP BY target) USING (content_id)
    WHERE step < 20)
SELECT content_id, moves_in, moves_out, flow_rank FROM ranks WHERE step = 20
