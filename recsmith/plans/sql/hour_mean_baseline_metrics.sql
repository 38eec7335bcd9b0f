-- Error of predicting each count by the mean count of its hour of day.
WITH means AS (SELECT hr, avg(cnt::DOUBLE) AS p FROM hourly_demand GROUP BY hr),
e AS (SELECT d.cnt::DOUBLE AS y, d.cnt::DOUBLE - m.p AS e FROM hourly_demand d JOIN means m ON d.hr IS NOT DISTINCT FROM m.hr)
SELECT count(*) AS n_rows, sqrt(avg(e * e)) AS rmse, avg(e * e) AS mse, avg(abs(e)) AS mae,
       1 - sum(e * e) / NULLIF(sum((y - (SELECT avg(y) FROM e)) ^ 2), 0) AS r2
FROM e
