-- One-row profile of the complete ratings.
WITH complete AS (
    SELECT item_key, user_key, rating, ts FROM product_ratings
    WHERE item_key IS NOT NULL AND user_key IS NOT NULL AND rating IS NOT NULL
      AND NOT isnan(rating) AND ts IS NOT NULL
)
SELECT count(*) AS n_rows, avg(CAST(rating AS DOUBLE)) AS rating_mean,
       stddev_samp(CAST(rating AS DOUBLE)) AS rating_stddev, min(rating) AS rating_min, max(rating) AS rating_max,
       min(ts) AS ts_min, max(ts) AS ts_max,
       strftime(make_timestamp(min(ts) * 1000000), '%d-%m-%Y %I:%M') AS ts_min_text,
       strftime(make_timestamp(max(ts) * 1000000), '%d-%m-%Y %I:%M') AS ts_max_text,
       count(DISTINCT user_key) AS n_users, count(DISTINCT item_key) AS n_items
FROM complete
