-- Mean rentals and rows per hour of day.
SELECT hr, avg(cnt::DOUBLE) AS mean_cnt, count(*) AS n_rows FROM hourly_demand WHERE hr IS NOT NULL GROUP BY hr
