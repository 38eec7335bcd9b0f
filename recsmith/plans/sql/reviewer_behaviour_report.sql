-- Count, rating-time spread and level percentages per reviewer.
WITH complete AS (
    SELECT item_key, user_key, rating, ts FROM product_ratings
    WHERE item_key IS NOT NULL AND user_key IS NOT NULL AND rating IS NOT NULL
      AND NOT isnan(rating) AND ts IS NOT NULL
)
SELECT user_key, count(*) AS n_ratings, coalesce(stddev_samp(ts), 0.0) AS ts_stddev,
       round_even(100.0 * count(*) FILTER (WHERE rating = 0) / count(*), 2) AS pct_0,
       round_even(100.0 * count(*) FILTER (WHERE rating = 1) / count(*), 2) AS pct_1,
       round_even(100.0 * count(*) FILTER (WHERE rating = 2) / count(*), 2) AS pct_2,
       round_even(100.0 * count(*) FILTER (WHERE rating = 3) / count(*), 2) AS pct_3,
       round_even(100.0 * count(*) FILTER (WHERE rating = 4) / count(*), 2) AS pct_4,
       round_even(100.0 * count(*) FILTER (WHERE rating = 5) / count(*), 2) AS pct_5
FROM complete GROUP BY user_key
