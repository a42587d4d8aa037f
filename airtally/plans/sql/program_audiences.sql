-- Who watched what, with the size of each audience.
-- uses: valid_plays
SELECT content_id, user_id, count(*) OVER (PARTITION BY content_id) AS viewers
FROM valid_plays
WHERE content_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY content_id, user_id
