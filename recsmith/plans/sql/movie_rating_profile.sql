-- Long-form profile of the movie ratings.
SELECT 'n_rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM movie_ratings
UNION ALL SELECT 'n_users', CAST(count(DISTINCT user_id) AS DOUBLE) FROM movie_ratings
UNION ALL SELECT 'n_movies', CAST(count(DISTINCT movie_id) AS DOUBLE) FROM movie_ratings
UNION ALL SELECT 'ts_min', CAST(min(ts) AS DOUBLE) FROM movie_ratings
UNION ALL SELECT 'ts_max', CAST(max(ts) AS DOUBLE) FROM movie_ratings
UNION ALL SELECT 'rating_mean', avg(rating::DOUBLE) FROM movie_ratings
UNION ALL SELECT 'rating_' || printf('%.1f', rating), CAST(count(*) AS DOUBLE) FROM movie_ratings GROUP BY rating
