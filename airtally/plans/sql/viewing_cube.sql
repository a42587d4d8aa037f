-- Viewing totals for every subset of four dimensions.
-- uses: enriched_plays
SELECT grouping(tenant, genre, event_type, device_type)::INTEGER AS rolled_up,
       tenant, genre, event_type, device_type, count(*) AS events, count(DISTINCT user_id) AS viewers,
       sum(minute_cents) / 100 AS total_viewing_minutes, avg(rate_cents) / 100 AS average_completion_rate
FROM enriched_plays
GROUP BY CUBE (tenant, genre, event_type, device_type)
HAVING count(*) > 0
