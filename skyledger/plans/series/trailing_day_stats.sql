SELECT id, datetime, temp, count(*) OVER frame AS n_readings, min(temp) OVER frame AS min_temp,
    max(temp) OVER frame AS max_temp, avg(temp) OVER frame AS avg_temp
FROM temp_series
WINDOW frame AS (PARTITION BY id ORDER BY t RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)
