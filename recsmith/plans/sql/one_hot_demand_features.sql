-- One-hot vectors of the categorical codes with the largest code dropped.
WITH kept AS (SELECT * FROM hourly_demand WHERE season IS NOT NULL AND yr IS NOT NULL AND mnth IS NOT NULL AND hr IS NOT NULL AND weekday IS NOT NULL AND weathersit IS NOT NULL),
m AS (SELECT max(season) AS m_season, max(yr) AS m_yr, max(mnth) AS m_mnth, max(hr) AS m_hr, max(weekday) AS m_weekday, max(weathersit) AS m_weathersit FROM kept)
SELECT instant, list_transform(range(m_season), lambda i: CASE WHEN i = season THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS season_vec, list_transform(range(m_yr), lambda i: CASE WHEN i = yr THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS yr_vec, list_transform(range(m_mnth), lambda i: CASE WHEN i = mnth THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS mnth_vec, list_transform(range(m_hr), lambda i: CASE WHEN i = hr THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS hr_vec, list_transform(range(m_weekday), lambda i: CASE WHEN i = weekday THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS weekday_vec, list_transform(range(m_weathersit), lambda i: CASE WHEN i = weathersit THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS weathersit_vec
FROM kept, m
