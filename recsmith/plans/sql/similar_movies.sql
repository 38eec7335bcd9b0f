-- Ten most similar other movies by factor cosine for movies 1 to 50, with titles.
WITH nz AS (
    SELECT movie_id, CAST(features AS DOUBLE[]) AS v, sqrt(list_dot_product(CAST(features AS DOUBLE[]), CAST(features AS DOUBLE[]))) AS n
    FROM movie_factors
),
f AS (SELECT * FROM nz WHERE n > 0),
sims AS (
    SELECT a.movie_id, b.movie_id AS similar_id, list_dot_product(a.v, b.v) / (a.n * b.n) AS cosine
    FROM f a JOIN f b ON a.movie_id <> b.movie_id WHERE a.movie_id BETWEEN 1 AND 50
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY cosine DESC, similar_id ASC) AS rank FROM sims
)
SELECT r.movie_id, CAST(r.rank AS INTEGER) AS rank, r.similar_id, r.cosine, t.title
FROM ranked r LEFT JOIN movies t ON t.movie_id = r.similar_id WHERE r.rank <= 10
