-- The two-second statistics of the whole Avro topic.
SELECT id, lon, lat, make_timestamp((datetime::BIGINT - k) * 1000000) AS window_start, count(*) AS n_readings,
    min(temp) AS min_temp, max(temp) AS max_temp, avg(pressure) AS avg_pressure, avg(humidity) AS avg_humidity
FROM topic_readings, range(2) AS steps(k)
GROUP BY ALL
