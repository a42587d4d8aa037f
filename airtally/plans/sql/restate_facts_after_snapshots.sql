-- The events whose program attributes later snapshots overturned.
-- uses: valid_plays, staged_snapshots
WITH versions AS (
    SELECT event_id, content_id, start_time_ts, e.load_date,
           first(s ORDER BY snapshot_date DESC, program_title DESC NULLS LAST, genre DESC NULLS LAST,
                            program_duration_minutes DESC NULLS LAST) FILTER (s.load_date <= e.load_date) AS was,
           first(s ORDER BY snapshot_date DESC, program_title DESC NULLS LAST, genre DESC NULLS LAST,
                            program_duration_minutes DESC NULLS LAST) AS now
    FROM valid_plays e
    JOIN staged_snapshots s ON s.program_id = e.content_id AND s.snapshot_date <= e.event_day
    GROUP BY play_no, event_id, content_id, start_time_ts, e.load_date)
SELECT event_id, content_id, start_time_ts, load_date,
       was.program_title AS old_title, now.program_title AS new_title,
       was.genre AS old_genre, now.genre AS new_genre,
       was.program_duration_minutes AS old_length, now.program_duration_minutes AS new_length
FROM versions
WHERE old_title IS DISTINCT FROM new_title OR old_genre IS DISTINCT FROM new_genre
   OR old_length IS DISTINCT FROM new_length
