-- Every row of the reviewer with the most complete rows (ties by key).
WITH complete AS (
    SELECT item_key, user_key, rating, ts FROM product_ratings
    WHERE item_key IS NOT NULL AND user_key IS NOT NULL AND rating IS NOT NULL
      AND NOT isnan(rating) AND ts IS NOT NULL
),
top AS (SELECT user_key FROM complete GROUP BY user_key ORDER BY count(*) DESC, user_key ASC LIMIT 1)
SELECT item_key, rating, ts FROM product_ratings WHERE user_key = (SELECT user_key FROM top)
