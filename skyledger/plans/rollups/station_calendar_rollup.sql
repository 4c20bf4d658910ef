SELECT id, level, date_trunc(level, day)::DATE AS period_start, count(*) AS n_readings, min(temp) - 273 AS min_celsius,
    max(temp) - 273 AS max_celsius, median(temp) AS median_temp,
    avg(good_pressure) AS avg_pressure, avg(good_humidity) AS avg_humidity
FROM usable_readings, unnest(['day', 'month', 'year']) AS levels(level)
GROUP BY ALL
