-- Each account's watch time and simultaneous plays.
-- uses: valid_plays
WITH plays AS (
    SELECT user_id, start_time_ts, max(end_time_ts) AS last_end
    FROM valid_plays WHERE user_id IS NOT NULL AND seconds > 0 GROUP BY user_id, event_id, start_time_ts),
edges AS (SELECT user_id, unnest([start_time_ts, last_end]) AS moment, unnest([1, -1]) AS step FROM plays),
steps AS (
    SELECT user_id, step, sum(step) OVER account AS running,
           coalesce(date_diff('second', moment, lead(moment) OVER account), 0) AS lasting
    FROM edges
    WINDOW account AS (PARTITION BY user_id ORDER BY moment, step ROWS UNBOUNDED PRECEDING))
SELECT user_id, count(*) FILTER (step = 1) AS plays, sum(running * lasting)::BIGINT AS summed_seconds,
       sum(if(running >= 1, lasting, 0))::BIGINT AS covered_seconds,
       sum(if(running >= 2, lasting, 0))::BIGINT AS shared_seconds, max(running)::BIGINT AS peak_streams
FROM steps
GROUP BY user_id
