-- Null count of each demand column with its type.
SELECT 'instant' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE instant IS NULL) AS n_null FROM hourly_demand
UNION ALL SELECT 'dteday' AS column_name, 'date' AS data_type, count(*) FILTER (WHERE dteday IS NULL) AS n_null FROM hourly_demand
UNION ALL SELECT 'season' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE season IS NULL) AS n_null FROM hourly_demand
UNION ALL SELECT 'yr' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE yr IS NULL) AS n_null FROM hourly_demand
UNION ALL SELECT 'mnth' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE mnth IS NULL) AS n_null FROM hourly_demand
UNION ALL SELECT 'hr' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE hr IS NULL) AS n_null FROM hourly_demand
UNION ALL SELECT 'holiday' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE holiday IS NULL) AS n_null FROM hourly_demand
UNION ALL SELECT 'weekday' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE weekday IS NULL) AS n_null FROM hourly_demand
UNION ALL SELECT 'workingday' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE workingday IS NULL) AS n_null FROM hourly_demand
UNION ALL SELECT 'weathersit' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE weathersit IS NULL) AS n_null FROM hourly_demand
UNION ALL SELECT 'temp' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE temp IS NULL) AS n_null FROM hourly_demand
UNION ALL SELECT 'atemp' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE atemp IS NULL) AS n_null FROM hourly_demand
UNION ALL SELECT 'hum' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE hum IS NULL) AS n_null FROM hourly_demand
UNION ALL SELECT 'windspeed' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE windspeed IS NULL) AS n_null FROM hourly_demand
UNION ALL SELECT 'casual' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE casual IS NULL) AS n_null FROM hourly_demand
UNION ALL SELECT 'registered' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE registered IS NULL) AS n_null FROM hourly_demand
UNION ALL SELECT 'cnt' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE cnt IS NULL) AS n_null FROM hourly_demand
UNION ALL SELECT 'zone_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE zone_id IS NULL) AS n_null FROM hourly_demand
