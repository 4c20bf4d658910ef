SELECT id, make_timestamp(half_hour * 1000000) AS window_start,
    count(*) FILTER (on_time) AS n_on_time, count(*) FILTER (NOT on_time) AS n_late,
    min(temp) FILTER (on_time) AS min_temp, max(temp) FILTER (on_time) AS max_temp,
    avg(pressure) FILTER (on_time) AS avg_pressure, avg(humidity) FILTER (on_time) AS avg_humidity
FROM (SELECT *, epoch(arrived_at) < half_hour + 1800 + 600 AS on_time FROM topic_readings)
GROUP BY ALL
