-- Top 10 users per movie by dot product, ties by user id.
WITH uf AS (SELECT user_id, CAST(features AS DOUBLE[]) AS v FROM movie_user_factors),
mf AS (SELECT movie_id, CAST(features AS DOUBLE[]) AS v FROM movie_factors),
scores AS (SELECT m.movie_id, u.user_id, list_dot_product(u.v, m.v) AS score FROM uf u CROSS JOIN mf m)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, user_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id ASC) AS rank FROM scores
) WHERE rank <= 10
