-- Top 3 movies for the users who rated movie 1.
WITH uf AS (SELECT user_id, CAST(features AS DOUBLE[]) AS v FROM movie_user_factors),
mf AS (SELECT movie_id, CAST(features AS DOUBLE[]) AS v FROM movie_factors),
chosen AS (SELECT DISTINCT user_id FROM movie_ratings WHERE movie_id = 1),
scores AS (
    SELECT u.user_id, m.movie_id, list_dot_product(u.v, m.v) AS score
    FROM uf u JOIN chosen c ON c.user_id = u.user_id CROSS JOIN mf m
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id ASC) AS rank FROM scores
) WHERE rank <= 3
