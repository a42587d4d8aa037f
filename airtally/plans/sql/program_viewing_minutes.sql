-- Viewing totals per program.
-- uses: enriched_plays
SELECT program_id, count(*) AS events, count(DISTINCT user_id) AS viewers,
       sum(minute_cents) / 100 AS total_viewing_minutes, avg(rate_cents) / 100 AS average_completion_rate
FROM enriched_plays
GROUP BY program_id
