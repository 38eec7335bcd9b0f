-- Flagged reviewers removed, then the newest rating per (user, item).
WITH complete AS (
    SELECT item_key, user_key, rating, ts FROM product_ratings
    WHERE item_key IS NOT NULL AND user_key IS NOT NULL AND rating IS NOT NULL
      AND NOT isnan(rating) AND ts IS NOT NULL
),
per_user AS (
    SELECT user_key, count(*) AS n, coalesce(stddev_samp(ts), 0.0) AS sd FROM complete GROUP BY user_key
),
per_value AS (SELECT user_key, rating, count(*) AS c FROM complete GROUP BY user_key, rating),
dominant AS (
    SELECT user_key, sum(c) AS n, round_even(100.0 * max(c) / sum(c), 2) AS pct FROM per_value GROUP BY user_key
),
flagged AS (
    SELECT user_key FROM per_user WHERE n > 50 AND sd < 31622400
    UNION
    SELECT user_key FROM dominant WHERE n > 50 AND pct > 90
),
kept AS (SELECT * FROM complete WHERE user_key NOT IN (SELECT user_key FROM flagged))
SELECT user_key, item_key, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_key, item_key ORDER BY ts DESC, rating DESC) AS rn FROM kept
) WHERE rn = 1
