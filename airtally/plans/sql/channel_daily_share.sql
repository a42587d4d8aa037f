-- Each channel's daily share of its tenant's live viewing.
-- uses: linear_channel_attribution
SELECT tenant, start_time_ts::DATE AS event_day, channel_id,
       sum(date_diff('second', start_time_ts, end_time_ts))::BIGINT AS watched_seconds,
       count(DISTINCT user_id) AS viewers,
       watched_seconds / nullif(sum(watched_seconds) OVER (PARTITION BY tenant, event_day), 0) AS viewing_share,
       rank() OVER (PARTITION BY tenant, event_day ORDER BY watched_seconds DESC)::INTEGER AS share_rank
FROM linear_channel_attribution
WHERE channel_id IS NOT NULL
GROUP BY tenant, event_day, channel_id
