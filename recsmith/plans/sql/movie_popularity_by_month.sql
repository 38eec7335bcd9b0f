-- Ratings, distinct raters and mean rating per movie and UTC month.
SELECT movie_id, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating::DOUBLE) AS rating_mean
FROM movie_ratings GROUP BY ALL
