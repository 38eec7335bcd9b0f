-- Newest rating per (user, item), ties on time to the larger rating.
WITH complete AS (
    SELECT item_key, user_key, rating, ts FROM product_ratings
    WHERE item_key IS NOT NULL AND user_key IS NOT NULL AND rating IS NOT NULL
      AND NOT isnan(rating) AND ts IS NOT NULL
)
SELECT user_key, item_key, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_key, item_key ORDER BY ts DESC, rating DESC) AS rn FROM complete
) WHERE rn = 1
