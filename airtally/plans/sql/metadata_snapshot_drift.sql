-- Where the dimension and the versioned metadata disagree.
-- uses: program_change_history, staged_versions
SELECT DISTINCT program_id,
       greatest(h.valid_from, v.valid_from::VARCHAR) AS from_day, least(h.valid_to, v.valid_to::VARCHAR) AS to_day,
       h.program_title IS DISTINCT FROM v.title AS title_differs,
       h.genre IS DISTINCT FROM v.genre AS genre_differs,
       h.program_duration_minutes IS DISTINCT FROM v.program_duration_minutes AS length_differs
FROM program_change_history h JOIN staged_versions v USING (program_id)
WHERE v.is_plausible AND from_day <= to_day AND (title_differs OR genre_differs OR length_differs)
