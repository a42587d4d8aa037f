-- Each tenant's hourly peak of simultaneous plays.
-- uses: valid_plays
WITH edges AS (
    SELECT tenant, unnest([start_time_ts, end_time_ts]) AS moment, unnest([1, -1]) AS step
    FROM valid_plays WHERE tenant IS NOT NULL AND seconds > 0),
starts AS (
    SELECT tenant, moment, sum(step) OVER (PARTITION BY tenant ORDER BY moment)::BIGINT AS running
    FROM edges QUALIFY step = 1)
SELECT tenant, date_trunc('hour', moment) AS hour_start, count(*) AS plays_started, max(running) AS peak_streams,
       first(moment ORDER BY running DESC, moment) AS peak_time
FROM starts
GROUP BY tenant, hour_start
