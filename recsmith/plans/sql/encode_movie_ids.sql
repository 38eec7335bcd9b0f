-- Dense ids per kind: 0 for the most rated id, ties by id.
WITH counted AS (
    SELECT 'user' AS kind, user_id AS original_id, count(*) AS c FROM movie_ratings GROUP BY user_id
    UNION ALL SELECT 'movie', movie_id, count(*) FROM movie_ratings GROUP BY movie_id
)
SELECT kind, original_id, CAST(row_number() OVER (PARTITION BY kind ORDER BY c DESC, original_id ASC) - 1 AS INTEGER) AS dense_id
FROM counted
