-- How many of each week's new viewers are active in later weeks.
-- uses: valid_plays
WITH visits AS (
    SELECT DISTINCT user_id, date_trunc('week', event_day)::DATE AS monday,
           min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM valid_plays WHERE user_id IS NOT NULL AND event_day IS NOT NULL),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM visits GROUP BY cohort_week)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS week_number, cohort_size,
       count(*) AS active_viewers, active_viewers / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_number, cohort_size
