SELECT coalesce(code, 'unknown') AS country, date_trunc('hour', make_timestamp(datetime::BIGINT * 1000000)) AS hour_start,
    count(*) AS n_readings, min(temp) AS min_temp, max(temp) AS max_temp,
    avg(pressure) FILTER (pressure BETWEEN 500 AND 1100) AS avg_pressure,
    avg(humidity) FILTER (humidity BETWEEN 1 AND 100) AS avg_humidity
FROM topic_readings
LEFT JOIN station_countries ON station_id = id
WHERE temp BETWEEN 180 AND 340
GROUP BY ALL
