-- Distinct complete rows equal to no training row (rows rated before 2020-01-01 UTC).
WITH complete AS (
    SELECT item_key, user_key, rating, ts FROM product_ratings
    WHERE item_key IS NOT NULL AND user_key IS NOT NULL AND rating IS NOT NULL
      AND NOT isnan(rating) AND ts IS NOT NULL
)
SELECT DISTINCT item_key, user_key, rating, ts FROM complete
EXCEPT
SELECT item_key, user_key, rating, ts FROM complete WHERE ts < 1577836800
