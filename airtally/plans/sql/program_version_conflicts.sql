-- The runs of days with no version of a program or several.
-- uses: staged_versions
WITH versions AS (SELECT * FROM staged_versions WHERE is_plausible AND valid_from <= valid_to),
turning_days AS (SELECT program_id, valid_from AS since FROM versions UNION SELECT program_id, valid_to + 1 FROM versions),
counted AS (
    SELECT program_id, since, count(*) FILTER (since BETWEEN valid_from AND valid_to) AS covering
    FROM turning_days JOIN versions USING (program_id)
    GROUP BY program_id, since
    QUALIFY covering IS DISTINCT FROM lag(covering) OVER (PARTITION BY program_id ORDER BY since))
SELECT program_id, since::VARCHAR AS from_day,
       (lead(since) OVER (PARTITION BY program_id ORDER BY since) - 1)::VARCHAR AS to_day,
       if(covering = 0, 'GAP', 'OVERLAP') AS problem, covering AS versions
FROM counted
QUALIFY to_day IS NOT NULL AND covering != 1
