-- Top 10 titled movies per user among movies the user has not rated.
WITH uf AS (SELECT user_id, CAST(features AS DOUBLE[]) AS v FROM movie_user_factors),
mf AS (SELECT movie_id, CAST(features AS DOUBLE[]) AS v FROM movie_factors),
seen AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings),
scores AS (
    SELECT u.user_id, m.movie_id, list_dot_product(u.v, m.v) AS score FROM uf u CROSS JOIN mf m
    WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = u.user_id AND s.movie_id = m.movie_id)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id ASC) AS rank FROM scores)
SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.movie_id, r.score, t.title
FROM ranked r LEFT JOIN movies t ON t.movie_id = r.movie_id WHERE r.rank <= 10
