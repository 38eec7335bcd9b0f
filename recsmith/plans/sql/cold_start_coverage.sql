-- Rating rows the model can score and the reasons for the rest.
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE u.user_id IS NOT NULL AND m.movie_id IS NOT NULL) AS n_scored,
       count(*) FILTER (WHERE u.user_id IS NULL) AS n_no_user,
       count(*) FILTER (WHERE m.movie_id IS NULL) AS n_no_movie,
       count(*) FILTER (WHERE t.movie_id IS NULL) AS n_unknown_movie
FROM movie_ratings r
LEFT JOIN movie_user_factors u ON u.user_id = r.user_id
LEFT JOIN movie_factors m ON m.movie_id = r.movie_id
LEFT JOIN movies t ON t.movie_id = r.movie_id
