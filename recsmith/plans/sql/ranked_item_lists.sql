-- Each user's top-10 movie ids in rank order.
WITH uf AS (SELECT user_id, CAST(features AS DOUBLE[]) AS v FROM movie_user_factors),
mf AS (SELECT movie_id, CAST(features AS DOUBLE[]) AS v FROM movie_factors),
scores AS (SELECT u.user_id, m.movie_id, list_dot_product(u.v, m.v) AS score FROM uf u CROSS JOIN mf m),
recs AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id ASC) AS rank FROM scores)
    WHERE rank <= 10
)
SELECT user_id, list(movie_id ORDER BY rank) AS movie_ids FROM recs GROUP BY user_id
