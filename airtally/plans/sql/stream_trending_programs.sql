-- The three most started programs per tenant and sliding hour.
-- uses: valid_plays
SELECT tenant, time_bucket(INTERVAL 15 MINUTES, start_time_ts) - to_minutes(back) AS period_start,
       row_number() OVER (PARTITION BY tenant, period_start ORDER BY count(*) DESC, content_id)::INTEGER AS top_rank,
       content_id, count(*) AS plays
FROM valid_plays, generate_series(0, 45, 15) quarters (back)
WHERE tenant IS NOT NULL AND content_id IS NOT NULL AND start_time_ts IS NOT NULL
GROUP BY tenant, period_start, content_id
QUALIFY top_rank <= 3
