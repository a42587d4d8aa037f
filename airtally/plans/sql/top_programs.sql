-- The three programs with the most valid minutes.
-- uses: enriched_plays
SELECT row_number() OVER (ORDER BY sum(minute_cents) DESC NULLS LAST, program_id NULLS LAST)::INTEGER AS top_rank,
       program_id, sum(minute_cents) / 100 AS total_viewing_minutes
FROM enriched_plays
GROUP BY program_id
QUALIFY top_rank <= 3
