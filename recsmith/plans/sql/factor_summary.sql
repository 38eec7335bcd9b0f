-- Rows, rank range and all-zero vectors of each factor table.
SELECT 'user' AS side, count(*) AS n_rows, CAST(min(len(features)) AS INTEGER) AS min_rank,
       CAST(max(len(features)) AS INTEGER) AS max_rank,
       count(*) FILTER (WHERE list_bool_and(list_transform(features, lambda x: x = 0))) AS n_zero
FROM movie_user_factors
UNION ALL
SELECT 'movie', count(*), CAST(min(len(features)) AS INTEGER), CAST(max(len(features)) AS INTEGER),
       count(*) FILTER (WHERE list_bool_and(list_transform(features, lambda x: x = 0)))
FROM movie_factors
