-- The pairs of programs that share at least five viewers.
-- uses: program_audiences
SELECT one.content_id AS content_id_1, other.content_id AS content_id_2, count(*) AS shared_viewers,
       one.viewers AS viewers_1, other.viewers AS viewers_2,
       shared_viewers / (viewers_1 + viewers_2 - shared_viewers) AS jaccard
FROM program_audiences one JOIN program_audiences other USING (user_id)
WHERE one.content_id < other.content_id
GROUP BY content_id_1, content_id_2, viewers_1, viewers_2
HAVING shared_viewers >= 5
