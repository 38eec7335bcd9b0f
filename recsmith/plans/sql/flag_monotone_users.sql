-- Reviewers with more than 50 complete rows whose commonest rating exceeds 90 %.
WITH complete AS (
    SELECT item_key, user_key, rating, ts FROM product_ratings
    WHERE item_key IS NOT NULL AND user_key IS NOT NULL AND rating IS NOT NULL
      AND NOT isnan(rating) AND ts IS NOT NULL
),
per_value AS (SELECT user_key, rating, count(*) AS c FROM complete GROUP BY user_key, rating),
dominant AS (
    SELECT user_key, sum(c) AS n, round_even(100.0 * max(c) / sum(c), 2) AS pct FROM per_value GROUP BY user_key
)
SELECT user_key, CAST(n AS BIGINT) AS n_ratings, pct AS top_share_pct FROM dominant WHERE n > 50 AND pct > 90
