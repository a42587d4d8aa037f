-- The staged program versions, with their bounds as text.
-- uses: staged_versions
SELECT * REPLACE (valid_from::VARCHAR AS valid_from, valid_to::VARCHAR AS valid_to)
FROM staged_versions
