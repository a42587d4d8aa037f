-- The share of plays that reach each tenth of a program.
-- uses: enriched_plays
SELECT program_id, milestone::INTEGER AS milestone, count(*) AS plays,
       count(*) FILTER (rate_cents >= steps.milestone * 100) AS plays_reaching, plays_reaching / plays AS share_reaching
FROM enriched_plays, generate_series(10, 100, 10) steps (milestone)
WHERE rate_cents IS NOT NULL
GROUP BY program_id, steps.milestone
