-- Mean hourly rentals and rows per month.
SELECT mnth, avg(cnt::DOUBLE) AS mean_cnt, count(*) AS n_rows FROM hourly_demand WHERE mnth IS NOT NULL GROUP BY mnth
