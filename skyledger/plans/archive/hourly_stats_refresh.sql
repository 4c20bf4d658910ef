SELECT id, hour_start, count(*) AS n_readings, min(temp) AS min_temp, max(temp) AS max_temp,
    avg(good_pressure) AS avg_pressure, avg(good_humidity) AS avg_humidity,
    count(DISTINCT arrived_utc::DATE)::INTEGER AS n_loads, max(arrived_utc::DATE) AS last_load
FROM usable_readings
GROUP BY ALL
