-- Pearson r of each coded attribute with the count.
SELECT 'season' AS attribute, regr_sxy(cnt::DOUBLE, season::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, season::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, season::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'holiday' AS attribute, regr_sxy(cnt::DOUBLE, holiday::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, holiday::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, holiday::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'weekday' AS attribute, regr_sxy(cnt::DOUBLE, weekday::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, weekday::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, weekday::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'workingday' AS attribute, regr_sxy(cnt::DOUBLE, workingday::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, workingday::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, workingday::DOUBLE)), 0) AS r FROM hourly_demand
UNION ALL SELECT 'weathersit' AS attribute, regr_sxy(cnt::DOUBLE, weathersit::DOUBLE) / NULLIF(sqrt(regr_sxx(cnt::DOUBLE, weathersit::DOUBLE)) * sqrt(regr_syy(cnt::DOUBLE, weathersit::DOUBLE)), 0) AS r FROM hourly_demand
