-- Daily, 7-day and 28-day active viewers per tenant.
-- uses: valid_plays
WITH visits AS (SELECT DISTINCT tenant, user_id, event_day AS visited FROM valid_plays WHERE user_id IS NOT NULL),
active_days AS (SELECT DISTINCT tenant, visited AS event_day FROM visits)
SELECT tenant, event_day, count(DISTINCT user_id) FILTER (visited = event_day) AS daily_viewers,
       count(DISTINCT user_id) FILTER (visited > event_day - 7) AS viewers_7d, count(DISTINCT user_id) AS viewers_28d
FROM active_days JOIN visits USING (tenant)
WHERE visited BETWEEN event_day - 27 AND event_day
GROUP BY tenant, event_day
