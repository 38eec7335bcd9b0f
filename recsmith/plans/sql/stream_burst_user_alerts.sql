-- (reviewer, UTC day) windows with more than 50 complete rows.
WITH complete AS (
    SELECT item_key, user_key, rating, ts FROM product_ratings
    WHERE item_key IS NOT NULL AND user_key IS NOT NULL AND rating IS NOT NULL
      AND NOT isnan(rating) AND ts IS NOT NULL
)
SELECT user_key, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, count(*) AS n_ratings
FROM complete GROUP BY ALL HAVING count(*) > 50
