-- Each event day after the first run and after the re-run.
-- uses: enriched_plays
SELECT event_day, count(*) AS row_count, sum(minute_cents) / 100 AS total_viewing_minutes,
       count(*) FILTER (load_date <= '2025-04-06') AS first_run_rows,
       bool_or(load_date > '2025-04-06') AS was_rerun
FROM enriched_plays
GROUP BY event_day
