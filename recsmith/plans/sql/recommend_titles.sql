-- Top 10 titled movies of the smallest user id.
WITH uf AS (SELECT user_id, CAST(features AS DOUBLE[]) AS v FROM movie_user_factors),
mf AS (SELECT movie_id, CAST(features AS DOUBLE[]) AS v FROM movie_factors),
scores AS (SELECT u.user_id, m.movie_id, list_dot_product(u.v, m.v) AS score FROM uf u CROSS JOIN mf m),
recs AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id ASC) AS rank FROM scores)
    WHERE rank <= 10
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.movie_id, r.score, t.title
FROM recs r LEFT JOIN movies t ON t.movie_id = r.movie_id
WHERE r.user_id = (SELECT min(user_id) FROM movie_user_factors)
