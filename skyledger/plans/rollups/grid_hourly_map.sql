SELECT hour_start, floor(CASE WHEN lon = 180 THEN -180 ELSE lon END / 5)::INTEGER * 5 AS cell_lon,
    floor(least(lat, 89) / 5)::INTEGER * 5 AS cell_lat, count(DISTINCT id) AS n_stations, count(*) AS n_readings,
    min(temp) AS min_temp, max(temp) AS max_temp,
    avg(good_pressure) AS avg_pressure, avg(good_humidity) AS avg_humidity
FROM usable_readings
WHERE has_position
GROUP BY ALL
