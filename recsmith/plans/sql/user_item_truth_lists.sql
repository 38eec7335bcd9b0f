-- Every movie each user rated, sorted, repeats kept.
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids, CAST(count(*) AS INTEGER) AS n FROM movie_ratings GROUP BY user_id
