-- Dense ids per kind: 0 for the most rated key, ties by key.
WITH complete AS (
    SELECT item_key, user_key, rating, ts FROM product_ratings
    WHERE item_key IS NOT NULL AND user_key IS NOT NULL AND rating IS NOT NULL
      AND NOT isnan(rating) AND ts IS NOT NULL
),
counted AS (
    SELECT 'user' AS kind, user_key AS key, count(*) AS c FROM complete GROUP BY user_key
    UNION ALL
    SELECT 'item', item_key, count(*) FROM complete GROUP BY item_key
),
dicts AS (
    SELECT kind, key, CAST(row_number() OVER (PARTITION BY kind ORDER BY c DESC, key ASC) - 1 AS INTEGER) AS id
    FROM counted
)
SELECT kind, key, id FROM dicts
