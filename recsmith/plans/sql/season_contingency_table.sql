-- Season against every observed (holiday, weekday, workingday, weathersit), zeros kept.
WITH kept AS (
    SELECT * FROM hourly_demand WHERE season IS NOT NULL AND holiday IS NOT NULL AND weekday IS NOT NULL
      AND workingday IS NOT NULL AND weathersit IS NOT NULL
),
seasons AS (SELECT DISTINCT season FROM kept),
combos AS (SELECT DISTINCT holiday, weekday, workingday, weathersit FROM kept),
counts AS (SELECT season, holiday, weekday, workingday, weathersit, count(*) AS n FROM kept GROUP BY ALL)
SELECT s.season, c.holiday, c.weekday, c.workingday, c.weathersit, coalesce(n.n, 0) AS n_rows
FROM seasons s CROSS JOIN combos c
LEFT JOIN counts n ON n.season = s.season AND n.holiday = c.holiday AND n.weekday = c.weekday
  AND n.workingday = c.workingday AND n.weathersit = c.weathersit
