-- The listed programs of each earlier run.
-- uses: report_records
WITH lists AS (
    SELECT run_id,
           last(json_extract(record, '$.top_3_programs_by_viewing_duration[*]') ORDER BY file_name, place) AS items
    FROM report_records
    WHERE json_type(record, 'top_3_programs_by_viewing_duration') = 'ARRAY'
    GROUP BY run_id),
entries AS (SELECT run_id, generate_subscripts(items, 1)::INTEGER AS top_rank, unnest(items) AS item FROM lists),
keyed AS (
    SELECT *, coalesce(json_keys(item), []) AS names,
           bool_or(list_contains(names, 'program_id')) OVER run AS has_ids,
           item ->> if(bool_or(list_contains(names, 'total_viewing_minutes')) OVER run, 'total_viewing_minutes',
                       list_filter(names, lambda name: contains(name, 'minute'))[1]) AS minutes
    FROM entries
    WINDOW run AS (PARTITION BY run_id))
SELECT run_id, top_rank,
       if(has_ids, coalesce(item ->> 'program_id', 'UNKNOWN_PROGRAM'), (top_rank - 1)::VARCHAR) AS program_label,
       CASE WHEN isfinite(try_cast(minutes AS DOUBLE)) THEN minutes::DOUBLE END AS total_viewing_minutes
FROM keyed
