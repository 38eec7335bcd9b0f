-- Rows per rating value, rank 1 for the most frequent, ties by value.
WITH complete AS (
    SELECT item_key, user_key, rating, ts FROM product_ratings
    WHERE item_key IS NOT NULL AND user_key IS NOT NULL AND rating IS NOT NULL
      AND NOT isnan(rating) AND ts IS NOT NULL
)
SELECT rating, count(*) AS n_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, rating ASC) AS INTEGER) AS rank
FROM complete GROUP BY rating
