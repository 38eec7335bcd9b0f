-- Null count of each rating column with its type.
SELECT 'item_key' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE item_key IS NULL) AS n_null FROM product_ratings
UNION ALL SELECT 'user_key', 'string', count(*) FILTER (WHERE user_key IS NULL) FROM product_ratings
UNION ALL SELECT 'rating', 'float', count(*) FILTER (WHERE rating IS NULL) FROM product_ratings
UNION ALL SELECT 'ts', 'bigint', count(*) FILTER (WHERE ts IS NULL) FROM product_ratings
