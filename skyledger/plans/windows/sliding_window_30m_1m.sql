SELECT id, lon, lat, make_timestamp((floor(datetime / 60)::BIGINT - k) * 60000000) AS window_start,
    min(temp) AS min_temp, max(temp) AS max_temp, avg(pressure) AS avg_pressure, avg(humidity) AS avg_humidity
FROM filled_readings, range(30) AS steps(k)
GROUP BY ALL
