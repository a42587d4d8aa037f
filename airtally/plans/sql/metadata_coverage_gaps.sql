-- The viewing without a program version, per content and cause.
-- uses: enriched_plays
WITH spans AS (
    SELECT program_id AS content_id, min(valid_from) AS earliest, max(valid_to) AS latest
    FROM staged_versions WHERE is_plausible GROUP BY program_id)
SELECT content_id,
       CASE WHEN content_id IS NULL THEN 'NO_CONTENT_ID' WHEN event_day IS NULL THEN 'NO_START'
            WHEN earliest IS NULL THEN 'UNKNOWN_PROGRAM' WHEN event_day < earliest THEN 'BEFORE_FIRST'
            WHEN event_day > latest THEN 'AFTER_LAST' ELSE 'BETWEEN_VERSIONS' END AS cause,
       count(*) AS events, sum(minute_cents) / 100 AS total_viewing_minutes,
       min(event_day) AS first_day, max(event_day) AS last_day
FROM enriched_plays LEFT JOIN spans USING (content_id)
WHERE program_id IS NULL
GROUP BY content_id, cause
