-- Per-user AP@10 against every rated movie, repeats counted in the denominator.
WITH uf AS (SELECT user_id, CAST(features AS DOUBLE[]) AS v FROM movie_user_factors),
mf AS (SELECT movie_id, CAST(features AS DOUBLE[]) AS v FROM movie_factors),
scores AS (SELECT u.user_id, m.movie_id, list_dot_product(u.v, m.v) AS score FROM uf u CROSS JOIN mf m),
recs AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id ASC) AS rank FROM scores)
    WHERE rank <= 10
),
seen AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings),
sizes AS (SELECT user_id, count(*) AS n FROM movie_ratings GROUP BY user_id),
marked AS (
    SELECT r.user_id, r.rank, CASE WHEN s.movie_id IS NULL THEN 0 ELSE 1 END AS hit FROM recs r
    LEFT JOIN seen s ON s.user_id = r.user_id AND s.movie_id = r.movie_id
),
prec AS (
    SELECT user_id, rank, hit,
           sum(hit) OVER (PARTITION BY user_id ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / rank AS p
    FROM marked
)
SELECT p.user_id, sum(CASE WHEN hit = 1 THEN p ELSE 0 END) / least(any_value(s.n), 10) AS ap
FROM prec p JOIN sizes s ON s.user_id = p.user_id GROUP BY p.user_id
