SELECT id, min(measured_at) AS run_start, max(measured_at) AS run_end, count(*) AS n_readings, temp, pressure, humidity
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY t)
        - row_number() OVER (PARTITION BY id, temp, pressure, humidity ORDER BY t) AS run
    FROM temp_series
    WHERE pressure IS NOT NULL AND humidity IS NOT NULL
)
GROUP BY id, temp, pressure, humidity, run
HAVING count(*) >= 3 AND max(t) - min(t) >= 21600
