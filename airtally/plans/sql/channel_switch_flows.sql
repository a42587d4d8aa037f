-- Moves of live viewers from one channel to another.
-- uses: linear_channel_attribution
WITH plays AS (
    SELECT DISTINCT tenant, user_id, start_time_ts, end_time_ts, channel_id
    FROM linear_channel_attribution WHERE user_id IS NOT NULL AND channel_id IS NOT NULL),
moves AS (
    SELECT tenant, user_id, lag(channel_id) OVER viewer AS from_channel, channel_id AS to_channel
    FROM plays
    WINDOW viewer AS (PARTITION BY tenant, user_id ORDER BY start_time_ts, end_time_ts, channel_id)
    QUALIFY from_channel != to_channel AND date_diff('second', lag(end_time_ts) OVER viewer, start_time_ts) <= 300)
SELECT tenant, from_channel, to_channel, count(*) AS switches, count(DISTINCT user_id) AS viewers,
       switches / sum(switches) OVER (PARTITION BY tenant, from_channel) AS outflow_share
FROM moves
GROUP BY tenant, from_channel, to_channel
