SELECT size_s, slide_s, id, make_timestamp((floor(datetime / slide_s)::BIGINT - k) * slide_s * 1000000) AS window_start,
    count(*) AS n_readings, min(temp) AS min_temp, max(temp) AS max_temp,
    avg(good_pressure) AS avg_pressure, avg(good_humidity) AS avg_humidity
FROM usable_readings, (VALUES (600, 600), (1500, 600), (86400, 21600)) AS settings(size_s, slide_s), range(4) AS steps(k)
WHERE (floor(datetime / slide_s)::BIGINT - k) * slide_s + size_s > datetime
GROUP BY ALL
