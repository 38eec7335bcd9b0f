-- Reviewers with more than 50 complete rows and a rating-time stddev below 366 days.
WITH complete AS (
    SELECT item_key, user_key, rating, ts FROM product_ratings
    WHERE item_key IS NOT NULL AND user_key IS NOT NULL AND rating IS NOT NULL
      AND NOT isnan(rating) AND ts IS NOT NULL
)
SELECT user_key, count(*) AS n_ratings, coalesce(stddev_samp(ts), 0.0) AS ts_stddev
FROM complete GROUP BY user_key
HAVING count(*) > 50 AND coalesce(stddev_samp(ts), 0.0) < 31622400
