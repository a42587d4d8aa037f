-- The top three programs per tenant and day, with their rank the day before.
-- uses: enriched_plays
WITH ranked AS (
    SELECT tenant, event_day,
           row_number() OVER (PARTITION BY tenant, event_day ORDER BY sum(minute_cents) DESC, program_id)::INTEGER
               AS top_rank,
           program_id, sum(minute_cents) / 100 AS total_viewing_minutes
    FROM enriched_plays WHERE tenant IS NOT NULL AND program_id IS NOT NULL
    GROUP BY tenant, event_day, program_id)
SELECT today.*, earlier.top_rank AS previous_rank
FROM ranked today
LEFT JOIN ranked earlier
  ON earlier.tenant = today.tenant AND earlier.program_id = today.program_id
 AND earlier.event_day = today.event_day - 1
WHERE today.top_rank <= 3
