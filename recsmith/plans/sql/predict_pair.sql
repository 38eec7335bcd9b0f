-- Score of the smallest user id with movie 1; NaN when either lacks factors.
WITH uf AS (SELECT user_id, CAST(features AS DOUBLE[]) AS v FROM movie_user_factors),
mf AS (SELECT movie_id, CAST(features AS DOUBLE[]) AS v FROM movie_factors),
pair AS (SELECT min(user_id) AS user_id, CAST(1 AS BIGINT) AS movie_id FROM movie_user_factors)
SELECT p.user_id, p.movie_id, coalesce(list_dot_product(u.v, m.v), 'NaN'::DOUBLE) AS prediction
FROM pair p LEFT JOIN uf u ON u.user_id = p.user_id LEFT JOIN mf m ON m.movie_id = p.movie_id
