-- The events on which the main job and the warehouse disagree.
-- uses: enriched_plays, warehouse_plays
WITH job AS (
    SELECT event_id, count(*) AS copies, sum(minute_cents) / 100 AS minutes, max(rate_cents) / 100 AS rate
    FROM enriched_plays GROUP BY event_id),
facts AS (
    SELECT event_id, count(*) AS copies, sum(minute_cents) / 100 AS minutes, max(rate_cents) / 100 AS rate
    FROM warehouse_plays WHERE validation_reason IS NULL GROUP BY event_id)
SELECT event_id,
       CASE WHEN facts.copies IS NULL THEN 'ONLY_JOB' WHEN job.copies IS NULL THEN 'ONLY_WAREHOUSE'
            WHEN job.copies != facts.copies THEN 'ROW_COUNT'
            WHEN job.minutes IS DISTINCT FROM facts.minutes THEN 'MINUTES'
            WHEN job.rate IS DISTINCT FROM facts.rate THEN 'RATE' END AS difference,
       coalesce(job.copies, 0) AS job_rows, coalesce(facts.copies, 0) AS warehouse_rows,
       job.minutes AS job_minutes, facts.minutes AS warehouse_minutes,
       job.rate AS job_rate, facts.rate AS warehouse_rate
FROM job FULL JOIN facts USING (event_id)
WHERE event_id IS NOT NULL AND difference IS NOT NULL
