-- Rating rows scored by the dot product of their factors; unknown pairs dropped.
WITH uf AS (SELECT user_id, CAST(features AS DOUBLE[]) AS v FROM movie_user_factors),
mf AS (SELECT movie_id, CAST(features AS DOUBLE[]) AS v FROM movie_factors)
SELECT r.user_id, r.movie_id, r.rating, list_dot_product(u.v, m.v) AS prediction
FROM movie_ratings r JOIN uf u ON u.user_id = r.user_id JOIN mf m ON m.movie_id = r.movie_id
