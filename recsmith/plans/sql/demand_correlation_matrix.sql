-- Pairwise-complete Pearson r of every ordered pair of continuous attributes.
SELECT 'temp' AS col_a, 'temp' AS col_b, CASE WHEN regr_sxx(temp::DOUBLE, temp::DOUBLE) > 0 THEN 1.0 END AS r FROM hourly_demand
UNION ALL SELECT 'temp' AS col_a, 'atemp' AS col_b, regr_sxy(atemp::DOUBLE, temp::DOUBLE) / NULLIF(sqrt(regr_sxx(atemp::DOUBLE, temp::DOUBLE)) * sqrt(regr_syy(atemp::DOUBLE, temp::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'temp' AS col_a, 'hum' AS col_b, regr_sxy(hum::DOUBLE, temp::DOUBLE) / NULLIF(sqrt(regr_sxx(hum::DOUBLE, temp::DOUBLE)) * sqrt(regr_syy(hum::DOUBLE, temp::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'temp' AS col_a, 'windspeed' AS col_b, regr_sxy(windspeed::DOUBLE, temp::DOUBLE) / NULLIF(sqrt(regr_sxx(windspeed::DOUBLE, temp::DOUBLE)) * sqrt(regr_syy(windspeed::DOUBLE, temp::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'temp' AS col_a, 'cnt' AS col_b, regr_sxy(cnt::DOUBLE, temp::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, temp::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, temp::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'atemp' AS col_a, 'temp' AS col_b, regr_sxy(atemp::DOUBLE, temp::DOUBLE) / NULLIF(sqrt(regr_sxx(atemp::DOUBLE, temp::DOUBLE)) * sqrt(regr_syy(atemp::DOUBLE, temp::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'atemp' AS col_a, 'atemp' AS col_b, CASE WHEN regr_sxx(atemp::DOUBLE, atemp::DOUBLE) > 0 THEN 1.0 END AS r FROM hourly_demand
UNION ALL SELECT 'atemp' AS col_a, 'hum' AS col_b, regr_sxy(hum::DOUBLE, atemp::DOUBLE) / NULLIF(sqrt(regr_sxx(hum::DOUBLE, atemp::DOUBLE)) * sqrt(regr_syy(hum::DOUBLE, atemp::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'atemp' AS col_a, 'windspeed' AS col_b, regr_sxy(windspeed::DOUBLE, atemp::DOUBLE) / NULLIF(sqrt(regr_sxx(windspeed::DOUBLE, atemp::DOUBLE)) * sqrt(regr_syy(windspeed::DOUBLE, atemp::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'atemp' AS col_a, 'cnt' AS col_b, regr_sxy(cnt::DOUBLE, atemp::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, atemp::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, atemp::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'hum' AS col_a, 'temp' AS col_b, regr_sxy(hum::DOUBLE, temp::DOUBLE) / NULLIF(sqrt(regr_sxx(hum::DOUBLE, temp::DOUBLE)) * sqrt(regr_syy(hum::DOUBLE, temp::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'hum' AS col_a, 'atemp' AS col_b, regr_sxy(hum::DOUBLE, atemp::DOUBLE) / NULLIF(sqrt(regr_sxx(hum::DOUBLE, atemp::DOUBLE)) * sqrt(regr_syy(hum::DOUBLE, atemp::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'hum' AS col_a, 'hum' AS col_b, CASE WHEN regr_sxx(hum::DOUBLE, hum::DOUBLE) > 0 THEN 1.0 END AS r FROM hourly_demand
UNION ALL SELECT 'hum' AS col_a, 'windspeed' AS col_b, regr_sxy(windspeed::DOUBLE, hum::DOUBLE) / NULLIF(sqrt(regr_sxx(windspeed::DOUBLE, hum::DOUBLE)) * sqrt(regr_syy(windspeed::DOUBLE, hum::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'hum' AS col_a, 'cnt' AS col_b, regr_sxy(cnt::DOUBLE, hum::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, hum::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, hum::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'windspeed' AS col_a, 'temp' AS col_b, regr_sxy(windspeed::DOUBLE, temp::DOUBLE) / NULLIF(sqrt(regr_sxx(windspeed::DOUBLE, temp::DOUBLE)) * sqrt(regr_syy(windspeed::DOUBLE, temp::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'windspeed' AS col_a, 'atemp' AS col_b, regr_sxy(windspeed::DOUBLE, atemp::DOUBLE) / NULLIF(sqrt(regr_sxx(windspeed::DOUBLE, atemp::DOUBLE)) * sqrt(regr_syy(windspeed::DOUBLE, atemp::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'windspeed' AS col_a, 'hum' AS col_b, regr_sxy(windspeed::DOUBLE, hum::DOUBLE) / NULLIF(sqrt(regr_sxx(windspeed::DOUBLE, hum::DOUBLE)) * sqrt(regr_syy(windspeed::DOUBLE, hum::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'windspeed' AS col_a, 'windspeed' AS col_b, CASE WHEN regr_sxx(windspeed::DOUBLE, windspeed::DOUBLE) > 0 THEN 1.0 END AS r FROM hourly_demand
UNION ALL SELECT 'windspeed' AS col_a, 'cnt' AS col_b, regr_sxy(cnt::DOUBLE, windspeed::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, windspeed::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, windspeed::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'cnt' AS col_a, 'temp' AS col_b, regr_sxy(cnt::DOUBLE, temp::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, temp::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, temp::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'cnt' AS col_a, 'atemp' AS col_b, regr_sxy(cnt::DOUBLE, atemp::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, atemp::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, atemp::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'cnt' AS col_a, 'hum' AS col_b, regr_sxy(cnt::DOUBLE, hum::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, hum::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, hum::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'cnt' AS col_a, 'windspeed' AS col_b, regr_sxy(cnt::DOUBLE, windspeed::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, windspeed::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, windspeed::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'cnt' AS col_a, 'cnt' AS col_b, CASE WHEN regr_sxx(cnt::DOUBLE, cnt::DOUBLE) > 0 THEN 1.0 END AS r FROM hourly_demand
