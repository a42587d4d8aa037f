-- The three programs with the most minutes in the fact table.
-- uses: warehouse_plays
SELECT row_number() OVER (ORDER BY sum(minute_cents) DESC NULLS LAST, program_id NULLS LAST)::INTEGER AS top_rank,
       program_id, sum(minute_cents) / 100 AS total_viewing_minutes
FROM warehouse_plays
WHERE validation_reason IS NULL
GROUP BY program_id
QUALIFY top_rank <= 3
