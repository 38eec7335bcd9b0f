-- Each user's ten best-rated movies (highest rating per movie, ties by id) with titles.
WITH best AS (SELECT user_id, movie_id, max(rating) AS rating FROM movie_ratings GROUP BY user_id, movie_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id ASC) AS rank FROM best)
SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.movie_id, r.rating, t.title
FROM ranked r LEFT JOIN movies t ON t.movie_id = r.movie_id WHERE r.rank <= 10
