SELECT IF(arrived_utc::DATE < (SELECT max(arrived_utc)::DATE - 3 FROM deliveries), 'summary', 'raw') AS tier,
    coalesce(id, 0) AS id, date_trunc('hour', coalesce(measured_at, TIMESTAMP '1970-01-01')) AS hour_start,
    count(*) AS n_readings, min(temp) FILTER (temp BETWEEN 180 AND 340) AS min_temp,
    max(temp) FILTER (temp BETWEEN 180 AND 340) AS max_temp, avg(temp) FILTER (temp BETWEEN 180 AND 340) AS avg_temp,
    avg(pressure) FILTER (pressure BETWEEN 500 AND 1100) AS avg_pressure,
    avg(humidity) FILTER (humidity BETWEEN 1 AND 100) AS avg_humidity
FROM deliveries
GROUP BY 1, 2, 3
