SELECT id AS idcity, make_timestamp(floor(datetime / 1800)::BIGINT * 1800000000) AS start_window, day AS window_date,
    max(temp) - 273 AS maxtemp, min(temp) - 273 AS mintemp,
    avg(good_humidity)::FLOAT AS avghumed, avg(good_pressure)::FLOAT AS avgpres
FROM usable_readings
GROUP BY ALL
