-- Rows per value of each categorical demand attribute, null included.
SELECT 'season' AS column_name, CAST(season AS INTEGER) AS value, count(*) AS n_rows FROM hourly_demand GROUP BY season
UNION ALL SELECT 'yr' AS column_name, CAST(yr AS INTEGER) AS value, count(*) AS n_rows FROM hourly_demand GROUP BY yr
UNION ALL SELECT 'mnth' AS column_name, CAST(mnth AS INTEGER) AS value, count(*) AS n_rows FROM hourly_demand GROUP BY mnth
UNION ALL SELECT 'hr' AS column_name, CAST(hr AS INTEGER) AS value, count(*) AS n_rows FROM hourly_demand GROUP BY hr
UNION ALL SELECT 'weekday' AS column_name, CAST(weekday AS INTEGER) AS value, count(*) AS n_rows FROM hourly_demand GROUP BY weekday
UNION ALL SELECT 'weathersit' AS column_name, CAST(weathersit AS INTEGER) AS value, count(*) AS n_rows FROM hourly_demand GROUP BY weathersit
UNION ALL SELECT 'holiday' AS column_name, CAST(holiday AS INTEGER) AS value, count(*) AS n_rows FROM hourly_demand GROUP BY holiday
UNION ALL SELECT 'workingday' AS column_name, CAST(workingday AS INTEGER) AS value, count(*) AS n_rows FROM hourly_demand GROUP BY workingday
