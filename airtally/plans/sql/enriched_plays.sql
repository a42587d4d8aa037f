-- The valid events with their versions, and measures in whole hundredths.
-- uses: valid_plays, staged_versions
SELECT e.*, v.program_id, v.title, v.genre, v.program_duration_minutes, v.valid_from, v.valid_to,
       (seconds * 100 + 30) // 60 AS minute_cents,
       CASE WHEN program_duration_minutes > 0 AND seconds IS NOT NULL
            THEN least(10000, (200 * minute_cents + program_duration_minutes)
                              // (2 * program_duration_minutes::BIGINT)) END AS rate_cents
FROM valid_plays e
LEFT JOIN (SELECT * FROM staged_versions WHERE is_plausible) v
  ON v.program_id = e.content_id AND e.event_day BETWEEN v.valid_from AND v.valid_to
