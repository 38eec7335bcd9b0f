-- Ratings, distinct raters, mean rating and last rating time per product.
WITH complete AS (
    SELECT item_key, user_key, rating, ts FROM product_ratings
    WHERE item_key IS NOT NULL AND user_key IS NOT NULL AND rating IS NOT NULL
      AND NOT isnan(rating) AND ts IS NOT NULL
)
SELECT item_key, count(*) AS n_ratings, count(DISTINCT user_key) AS n_users,
       avg(CAST(rating AS DOUBLE)) AS rating_mean, max(ts) AS last_ts
FROM complete GROUP BY item_key
