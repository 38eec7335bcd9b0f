-- Record id, the ten features as doubles in model order, and the count as label.
SELECT instant, [holiday::DOUBLE, workingday::DOUBLE, temp::DOUBLE, hum::DOUBLE, season::DOUBLE, yr::DOUBLE, mnth::DOUBLE, hr::DOUBLE, weekday::DOUBLE, weathersit::DOUBLE] AS features, cnt::DOUBLE AS label
FROM hourly_demand WHERE holiday IS NOT NULL AND workingday IS NOT NULL AND temp IS NOT NULL AND hum IS NOT NULL AND season IS NOT NULL AND yr IS NOT NULL AND mnth IS NOT NULL AND hr IS NOT NULL AND weekday IS NOT NULL AND weathersit IS NOT NULL
