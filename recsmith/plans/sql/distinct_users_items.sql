-- Distinct reviewers and products among complete rows.
WITH complete AS (
    SELECT item_key, user_key, rating, ts FROM product_ratings
    WHERE item_key IS NOT NULL AND user_key IS NOT NULL AND rating IS NOT NULL
      AND NOT isnan(rating) AND ts IS NOT NULL
)
SELECT count(DISTINCT user_key) AS n_users, count(DISTINCT item_key) AS n_items FROM complete
