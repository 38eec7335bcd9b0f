-- Share of each reviewer's commonest rating value.
WITH complete AS (
    SELECT item_key, user_key, rating, ts FROM product_ratings
    WHERE item_key IS NOT NULL AND user_key IS NOT NULL AND rating IS NOT NULL
      AND NOT isnan(rating) AND ts IS NOT NULL
),
per_value AS (SELECT user_key, rating, count(*) AS c FROM complete GROUP BY user_key, rating)
SELECT user_key, CAST(sum(c) AS BIGINT) AS n_ratings, round_even(100.0 * max(c) / sum(c), 2) AS top_share_pct
FROM per_value GROUP BY user_key
