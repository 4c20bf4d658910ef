SELECT idcity, make_timestamp(epoch_us(start_window))::DATE AS day, name, count(*) AS n_log_rows,
    count(DISTINCT start_window) AS n_windows, max(maxtemp) FILTER (maxtemp BETWEEN -93 AND 67) AS top_maxtemp,
    avg(avgpres) FILTER (is_current AND avgpres BETWEEN 500 AND 1100) AS avg_pressure
FROM (SELECT *, row_id = max(row_id) OVER (PARTITION BY idcity, start_window, maxtemp) AS is_current FROM measure_log)
LEFT JOIN stations ON station_id = idcity
WHERE idcity <> 0
GROUP BY ALL
