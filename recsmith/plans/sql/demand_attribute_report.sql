-- Target correlations, correlation matrix and monthly/hourly means in one table.
SELECT 'target_r' AS kind, 'season' AS attribute, regr_sxy(cnt::DOUBLE, season::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, season::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, season::DOUBLE)), 0) AS value FROM hourly_demand
UNION ALL SELECT 'target_r' AS kind, 'holiday' AS attribute, regr_sxy(cnt::DOUBLE, holiday::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, holiday::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, holiday::DOUBLE)), 0) AS value FROM hourly_demand
UNION ALL SELECT 'target_r' AS kind, 'weekday' AS attribute, regr_sxy(cnt::DOUBLE, weekday::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, weekday::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, weekday::DOUBLE)), 0) AS value FROM hourly_demand
UNION ALL SELECT 'target_r' AS kind, 'workingday' AS attribute, regr_sxy(cnt::DOUBLE, workingday::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, workingday::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, workingday::DOUBLE)), 0) AS value FROM hourly_demand
UNION ALL SELECT 'target_r' AS kind, 'weathersit' AS attribute, regr_sxy(cnt::DOUBLE, weathersit::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, weathersit::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, weathersit::DOUBLE)), 0) AS value FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'temp|temp', CASE WHEN regr_sxx(temp::DOUBLE, temp::DOUBLE) > 0 THEN 1.0 END FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'temp|atemp', regr_sxy(atemp::DOUBLE, temp::DOUBLE) / NULLIF(sqrt(regr_sxx(atemp::DOUBLE, temp::DOUBLE)) * sqrt(regr_syy(atemp::DOUBLE, temp::DOUBLE)), 0) FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'temp|hum', regr_sxy(hum::DOUBLE, temp::DOUBLE) / NULLIF(sqrt(regr_sxx(hum::DOUBLE, temp::DOUBLE)) * sqrt(regr_syy(hum::DOUBLE, temp::DOUBLE)), 0) FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'temp|windspeed', regr_sxy(windspeed::DOUBLE, temp::DOUBLE) / NULLIF(sqrt(regr_sxx(windspeed::DOUBLE, temp::DOUBLE)) * sqrt(regr_syy(windspeed::DOUBLE, temp::DOUBLE)), 0) FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'temp|cnt', regr_sxy(cnt::DOUBLE, temp::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, temp::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, temp::DOUBLE)), 0) FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'atemp|temp', regr_sxy(atemp::DOUBLE, temp::DOUBLE) / NULLIF(sqrt(regr_sxx(atemp::DOUBLE, temp::DOUBLE)) * sqrt(regr_syy(atemp::DOUBLE, temp::DOUBLE)), 0) FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'atemp|atemp', CASE WHEN regr_sxx(atemp::DOUBLE, atemp::DOUBLE) > 0 THEN 1.0 END FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'atemp|hum', regr_sxy(hum::DOUBLE, atemp::DOUBLE) / NULLIF(sqrt(regr_sxx(hum::DOUBLE, atemp::DOUBLE)) * sqrt(regr_syy(hum::DOUBLE, atemp::DOUBLE)), 0) FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'atemp|windspeed', regr_sxy(windspeed::DOUBLE, atemp::DOUBLE) / NULLIF(sqrt(regr_sxx(windspeed::DOUBLE, atemp::DOUBLE)) * sqrt(regr_syy(windspeed::DOUBLE, atemp::DOUBLE)), 0) FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'atemp|cnt', regr_sxy(cnt::DOUBLE, atemp::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, atemp::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, atemp::DOUBLE)), 0) FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'hum|temp', regr_sxy(hum::DOUBLE, temp::DOUBLE) / NULLIF(sqrt(regr_sxx(hum::DOUBLE, temp::DOUBLE)) * sqrt(regr_syy(hum::DOUBLE, temp::DOUBLE)), 0) FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'hum|atemp', regr_sxy(hum::DOUBLE, atemp::DOUBLE) / NULLIF(sqrt(regr_sxx(hum::DOUBLE, atemp::DOUBLE)) * sqrt(regr_syy(hum::DOUBLE, atemp::DOUBLE)), 0) FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'hum|hum', CASE WHEN regr_sxx(hum::DOUBLE, hum::DOUBLE) > 0 THEN 1.0 END FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'hum|windspeed', regr_sxy(windspeed::DOUBLE, hum::DOUBLE) / NULLIF(sqrt(regr_sxx(windspeed::DOUBLE, hum::DOUBLE)) * sqrt(regr_syy(windspeed::DOUBLE, hum::DOUBLE)), 0) FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'hum|cnt', regr_sxy(cnt::DOUBLE, hum::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, hum::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, hum::DOUBLE)), 0) FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'windspeed|temp', regr_sxy(windspeed::DOUBLE, temp::DOUBLE) / NULLIF(sqrt(regr_sxx(windspeed::DOUBLE, temp::DOUBLE)) * sqrt(regr_syy(windspeed::DOUBLE, temp::DOUBLE)), 0) FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'windspeed|atemp', regr_sxy(windspeed::DOUBLE, atemp::DOUBLE) / NULLIF(sqrt(regr_sxx(windspeed::DOUBLE, atemp::DOUBLE)) * sqrt(regr_syy(windspeed::DOUBLE, atemp::DOUBLE)), 0) FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'windspeed|hum', regr_sxy(windspeed::DOUBLE, hum::DOUBLE) / NULLIF(sqrt(regr_sxx(windspeed::DOUBLE, hum::DOUBLE)) * sqrt(regr_syy(windspeed::DOUBLE, hum::DOUBLE)), 0) FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'windspeed|windspeed', CASE WHEN regr_sxx(windspeed::DOUBLE, windspeed::DOUBLE) > 0 THEN 1.0 END FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'windspeed|cnt', regr_sxy(cnt::DOUBLE, windspeed::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, windspeed::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, windspeed::DOUBLE)), 0) FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'cnt|temp', regr_sxy(cnt::DOUBLE, temp::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, temp::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, temp::DOUBLE)), 0) FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'cnt|atemp', regr_sxy(cnt::DOUBLE, atemp::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, atemp::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, atemp::DOUBLE)), 0) FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'cnt|hum', regr_sxy(cnt::DOUBLE, hum::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, hum::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, hum::DOUBLE)), 0) FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'cnt|windspeed', regr_sxy(cnt::DOUBLE, windspeed::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, windspeed::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, windspeed::DOUBLE)), 0) FROM hourly_demand
UNION ALL SELECT 'matrix_r', 'cnt|cnt', CASE WHEN regr_sxx(cnt::DOUBLE, cnt::DOUBLE) > 0 THEN 1.0 END FROM hourly_demand
UNION ALL SELECT 'month_mean', CAST(mnth AS VARCHAR), avg(cnt::DOUBLE) FROM hourly_demand WHERE mnth IS NOT NULL GROUP BY mnth
UNION ALL SELECT 'hour_mean', CAST(hr AS VARCHAR), avg(cnt::DOUBLE) FROM hourly_demand WHERE hr IS NOT NULL GROUP BY hr
