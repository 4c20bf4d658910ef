SELECT id, lon, lat, make_timestamp(half_hour * 1000000) AS window_start, count(*) AS n_readings,
    min(temp) AS min_temp, max(temp) AS max_temp, avg(pressure) AS avg_pressure, avg(humidity) AS avg_humidity
FROM (SELECT DISTINCT lon, lat, temp, pressure, humidity, temp_min, temp_max, id, datetime, half_hour FROM topic_readings)
GROUP BY ALL
