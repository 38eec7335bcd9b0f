-- Count, mean, sample stddev, min and max of the numeric demand columns.
SELECT 'instant' AS column_name, count(instant) AS n, avg(instant::DOUBLE) AS mean, stddev_samp(instant::DOUBLE) AS stddev, min(instant)::DOUBLE AS min, max(instant)::DOUBLE AS max FROM hourly_demand
UNION ALL SELECT 'casual' AS column_name, count(casual) AS n, avg(casual::DOUBLE) AS mean, stddev_samp(casual::DOUBLE) AS stddev, min(casual)::DOUBLE AS min, max(casual)::DOUBLE AS max FROM hourly_demand
UNION ALL SELECT 'registered' AS column_name, count(registered) AS n, avg(registered::DOUBLE) AS mean, stddev_samp(registered::DOUBLE) AS stddev, min(registered)::DOUBLE AS min, max(registered)::DOUBLE AS max FROM hourly_demand
UNION ALL SELECT 'cnt' AS column_name, count(cnt) AS n, avg(cnt::DOUBLE) AS mean, stddev_samp(cnt::DOUBLE) AS stddev, min(cnt)::DOUBLE AS min, max(cnt)::DOUBLE AS max FROM hourly_demand
UNION ALL SELECT 'temp' AS column_name, count(temp) AS n, avg(temp::DOUBLE) AS mean, stddev_samp(temp::DOUBLE) AS stddev, min(temp)::DOUBLE AS min, max(temp)::DOUBLE AS max FROM hourly_demand
UNION ALL SELECT 'atemp' AS column_name, count(atemp) AS n, avg(atemp::DOUBLE) AS mean, stddev_samp(atemp::DOUBLE) AS stddev, min(atemp)::DOUBLE AS min, max(atemp)::DOUBLE AS max FROM hourly_demand
UNION ALL SELECT 'hum' AS column_name, count(hum) AS n, avg(hum::DOUBLE) AS mean, stddev_samp(hum::DOUBLE) AS stddev, min(hum)::DOUBLE AS min, max(hum)::DOUBLE AS max FROM hourly_demand
UNION ALL SELECT 'windspeed' AS column_name, count(windspeed) AS n, avg(windspeed::DOUBLE) AS mean, stddev_samp(windspeed::DOUBLE) AS stddev, min(windspeed)::DOUBLE AS min, max(windspeed)::DOUBLE AS max FROM hourly_demand
UNION ALL SELECT 'hr' AS column_name, count(hr) AS n, avg(hr::DOUBLE) AS mean, stddev_samp(hr::DOUBLE) AS stddev, min(hr)::DOUBLE AS min, max(hr)::DOUBLE AS max FROM hourly_demand
