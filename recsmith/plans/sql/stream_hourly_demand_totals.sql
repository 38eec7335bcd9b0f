-- Citywide totals per (day, hour) over distinct records.
WITH records AS (SELECT DISTINCT ON (instant) * FROM hourly_demand)
SELECT dteday, hr, count(DISTINCT zone_id) AS n_zones, CAST(sum(cnt) AS BIGINT) AS total_cnt,
       CAST(sum(casual) AS BIGINT) AS total_casual, CAST(sum(registered) AS BIGINT) AS total_registered
FROM records GROUP BY dteday, hr
