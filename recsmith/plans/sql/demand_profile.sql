-- Null counts, numeric summaries and category counts as one long report.
SELECT 'nulls' AS section, 'instant' AS column_name, '' AS value_label, CAST(count(*) FILTER (WHERE instant IS NULL) AS DOUBLE) AS value FROM hourly_demand
UNION ALL SELECT 'nulls' AS section, 'dteday' AS column_name, '' AS value_label, CAST(count(*) FILTER (WHERE dteday IS NULL) AS DOUBLE) AS value FROM hourly_demand
UNION ALL SELECT 'nulls' AS section, 'season' AS column_name, '' AS value_label, CAST(count(*) FILTER (WHERE season IS NULL) AS DOUBLE) AS value FROM hourly_demand
UNION ALL SELECT 'nulls' AS section, 'yr' AS column_name, '' AS value_label, CAST(count(*) FILTER (WHERE yr IS NULL) AS DOUBLE) AS value FROM hourly_demand
UNION ALL SELECT 'nulls' AS section, 'mnth' AS column_name, '' AS value_label, CAST(count(*) FILTER (WHERE mnth IS NULL) AS DOUBLE) AS value FROM hourly_demand
UNION ALL SELECT 'nulls' AS section, 'hr' AS column_name, '' AS value_label, CAST(count(*) FILTER (WHERE hr IS NULL) AS DOUBLE) AS value FROM hourly_demand
UNION ALL SELECT 'nulls' AS section, 'holiday' AS column_name, '' AS value_label, CAST(count(*) FILTER (WHERE holiday IS NULL) AS DOUBLE) AS value FROM hourly_demand
UNION ALL SELECT 'nulls' AS section, 'weekday' AS column_name, '' AS value_label, CAST(count(*) FILTER (WHERE weekday IS NULL) AS DOUBLE) AS value FROM hourly_demand
UNION ALL SELECT 'nulls' AS section, 'workingday' AS column_name, '' AS value_label, CAST(count(*) FILTER (WHERE workingday IS NULL) AS DOUBLE) AS value FROM hourly_demand
UNION ALL SELECT 'nulls' AS section, 'weathersit' AS column_name, '' AS value_label, CAST(count(*) FILTER (WHERE weathersit IS NULL) AS DOUBLE) AS value FROM hourly_demand
UNION ALL SELECT 'nulls' AS section, 'temp' AS column_name, '' AS value_label, CAST(count(*) FILTER (WHERE temp IS NULL) AS DOUBLE) AS value FROM hourly_demand
UNION ALL SELECT 'nulls' AS section, 'atemp' AS column_name, '' AS value_label, CAST(count(*) FILTER (WHERE atemp IS NULL) AS DOUBLE) AS value FROM hourly_demand
UNION ALL SELECT 'nulls' AS section, 'hum' AS column_name, '' AS value_label, CAST(count(*) FILTER (WHERE hum IS NULL) AS DOUBLE) AS value FROM hourly_demand
UNION ALL SELECT 'nulls' AS section, 'windspeed' AS column_name, '' AS value_label, CAST(count(*) FILTER (WHERE windspeed IS NULL) AS DOUBLE) AS value FROM hourly_demand
UNION ALL SELECT 'nulls' AS section, 'casual' AS column_name, '' AS value_label, CAST(count(*) FILTER (WHERE casual IS NULL) AS DOUBLE) AS value FROM hourly_demand
UNION ALL SELECT 'nulls' AS section, 'registered' AS column_name, '' AS value_label, CAST(count(*) FILTER (WHERE registered IS NULL) AS DOUBLE) AS value FROM hourly_demand
UNION ALL SELECT 'nulls' AS section, 'cnt' AS column_name, '' AS value_label, CAST(count(*) FILTER (WHERE cnt IS NULL) AS DOUBLE) AS value FROM hourly_demand
UNION ALL SELECT 'nulls' AS section, 'zone_id' AS column_name, '' AS value_label, CAST(count(*) FILTER (WHERE zone_id IS NULL) AS DOUBLE) AS value FROM hourly_demand
UNION ALL SELECT 'summary', 'instant', m, v FROM (SELECT unnest(['count', 'mean', 'stddev', 'min', 'max']) AS m, unnest([count(instant)::DOUBLE, avg(instant::DOUBLE), stddev_samp(instant::DOUBLE), min(instant)::DOUBLE, max(instant)::DOUBLE]) AS v FROM hourly_demand)
UNION ALL SELECT 'summary', 'casual', m, v FROM (SELECT unnest(['count', 'mean', 'stddev', 'min', 'max']) AS m, unnest([count(casual)::DOUBLE, avg(casual::DOUBLE), stddev_samp(casual::DOUBLE), min(casual)::DOUBLE, max(casual)::DOUBLE]) AS v FROM hourly_demand)
UNION ALL SELECT 'summary', 'registered', m, v FROM (SELECT unnest(['count', 'mean', 'stddev', 'min', 'max']) AS m, unnest([count(registered)::DOUBLE, avg(registered::DOUBLE), stddev_samp(registered::DOUBLE), min(registered)::DOUBLE, max(registered)::DOUBLE]) AS v FROM hourly_demand)
UNION ALL SELECT 'summary', 'cnt', m, v FROM (SELECT unnest(['count', 'mean', 'stddev', 'min', 'max']) AS m, unnest([count(cnt)::DOUBLE, avg(cnt::DOUBLE), stddev_samp(cnt::DOUBLE), min(cnt)::DOUBLE, max(cnt)::DOUBLE]) AS v FROM hourly_demand)
UNION ALL SELECT 'summary', 'temp', m, v FROM (SELECT unnest(['count', 'mean', 'stddev', 'min', 'max']) AS m, unnest([count(temp)::DOUBLE, avg(temp::DOUBLE), stddev_samp(temp::DOUBLE), min(temp)::DOUBLE, max(temp)::DOUBLE]) AS v FROM hourly_demand)
UNION ALL SELECT 'summary', 'atemp', m, v FROM (SELECT unnest(['count', 'mean', 'stddev', 'min', 'max']) AS m, unnest([count(atemp)::DOUBLE, avg(atemp::DOUBLE), stddev_samp(atemp::DOUBLE), min(atemp)::DOUBLE, max(atemp)::DOUBLE]) AS v FROM hourly_demand)
UNION ALL SELECT 'summary', 'hum', m, v FROM (SELECT unnest(['count', 'mean', 'stddev', 'min', 'max']) AS m, unnest([count(hum)::DOUBLE, avg(hum::DOUBLE), stddev_samp(hum::DOUBLE), min(hum)::DOUBLE, max(hum)::DOUBLE]) AS v FROM hourly_demand)
UNION ALL SELECT 'summary', 'windspeed', m, v FROM (SELECT unnest(['count', 'mean', 'stddev', 'min', 'max']) AS m, unnest([count(windspeed)::DOUBLE, avg(windspeed::DOUBLE), stddev_samp(windspeed::DOUBLE), min(windspeed)::DOUBLE, max(windspeed)::DOUBLE]) AS v FROM hourly_demand)
UNION ALL SELECT 'summary', 'hr', m, v FROM (SELECT unnest(['count', 'mean', 'stddev', 'min', 'max']) AS m, unnest([count(hr)::DOUBLE, avg(hr::DOUBLE), stddev_samp(hr::DOUBLE), min(hr)::DOUBLE, max(hr)::DOUBLE]) AS v FROM hourly_demand)
UNION ALL SELECT 'categories', 'season', coalesce(CAST(season AS VARCHAR), 'null'), CAST(count(*) AS DOUBLE) FROM hourly_demand GROUP BY season
UNION ALL SELECT 'categories', 'yr', coalesce(CAST(yr AS VARCHAR), 'null'), CAST(count(*) AS DOUBLE) FROM hourly_demand GROUP BY yr
UNION ALL SELECT 'categories', 'mnth', coalesce(CAST(mnth AS VARCHAR), 'null'), CAST(count(*) AS DOUBLE) FROM hourly_demand GROUP BY mnth
UNION ALL SELECT 'categories', 'hr', coalesce(CAST(hr AS VARCHAR), 'null'), CAST(count(*) AS DOUBLE) FROM hourly_demand GROUP BY hr
UNION ALL SELECT 'categories', 'weekday', coalesce(CAST(weekday AS VARCHAR), 'null'), CAST(count(*) AS DOUBLE) FROM hourly_demand GROUP BY weekday
UNION ALL SELECT 'categories', 'weathersit', coalesce(CAST(weathersit AS VARCHAR), 'null'), CAST(count(*) AS DOUBLE) FROM hourly_demand GROUP BY weathersit
UNION ALL SELECT 'categories', 'holiday', coalesce(CAST(holiday AS VARCHAR), 'null'), CAST(count(*) AS DOUBLE) FROM hourly_demand GROUP BY holiday
UNION ALL SELECT 'categories', 'workingday', coalesce(CAST(workingday AS VARCHAR), 'null'), CAST(count(*) AS DOUBLE) FROM hourly_demand GROUP BY workingday
