-- A reading counts if it arrives less than ten minutes after its window ends.
SELECT id, lon, lat, make_timestamp(half_hour * 1000000) AS window_start, count(*) AS n_readings,
    min(temp) AS min_temp, max(temp) AS max_temp, avg(pressure) AS avg_pressure, avg(humidity) AS avg_humidity
FROM topic_readings
WHERE datetime <= epoch(arrived_at) + 60 AND epoch(arrived_at) < half_hour + 1800 + 600
GROUP BY ALL
