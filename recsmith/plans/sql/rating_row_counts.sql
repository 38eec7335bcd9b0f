-- Rows loaded, complete, and distinct (user, item) pairs among complete rows.
WITH complete AS (
    SELECT item_key, user_key, rating, ts FROM product_ratings
    WHERE item_key IS NOT NULL AND user_key IS NOT NULL AND rating IS NOT NULL
      AND NOT isnan(rating) AND ts IS NOT NULL
)
SELECT 'loaded' AS stage, count(*) AS n_rows FROM product_ratings
UNION ALL SELECT 'complete', count(*) FROM complete
UNION ALL SELECT 'latest', count(*) FROM (SELECT DISTINCT user_key, item_key FROM complete)
