-- Valid lines, each (file, line number) once.
WITH parts AS (SELECT *, string_split(line, ',') AS f FROM rating_lines),
parsed AS (
    SELECT source_file, line_no, line, f,
           CASE WHEN len(f) <> 4 THEN 'field_count'
                WHEN NOT regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_rating'
                WHEN NOT regexp_full_match(f[4], '-?[0-9]+') OR TRY_CAST(f[4] AS BIGINT) IS NULL
                     OR TRY_CAST(f[4] AS BIGINT) NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_timestamp'
           END AS reason
    FROM parts
)
SELECT DISTINCT source_file, line_no, f[1] AS item_key, f[2] AS user_key, CAST(trim(f[3]) AS FLOAT) AS rating, CAST(f[4] AS BIGINT) AS ts FROM parsed WHERE reason IS NULL
