-- MSE, RMSE and MAE of the factor model on the ratings it can score.
WITH uf AS (SELECT user_id, CAST(features AS DOUBLE[]) AS v FROM movie_user_factors),
mf AS (SELECT movie_id, CAST(features AS DOUBLE[]) AS v FROM movie_factors),
e AS (
    SELECT r.rating::DOUBLE - list_dot_product(u.v, m.v) AS e
    FROM movie_ratings r JOIN uf u ON u.user_id = r.user_id JOIN mf m ON m.movie_id = r.movie_id
)
SELECT count(*) AS n_pairs, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae FROM e
