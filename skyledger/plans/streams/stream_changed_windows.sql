SELECT batch_date, id, lon, lat, make_timestamp(half_hour * 1000000) AS window_start, count(*) AS n_readings,
    min(temp) AS min_temp, max(temp) AS max_temp, avg(pressure) AS avg_pressure, avg(humidity) AS avg_humidity,
    bool_and(arrival_date = batch_date) AS is_new
FROM topic_readings
JOIN (SELECT DISTINCT arrival_date AS batch_date, id, lon, lat, half_hour FROM topic_readings)
    USING (id, lon, lat, half_hour)
WHERE arrival_date <= batch_date
GROUP BY batch_date, id, lon, lat, window_start
