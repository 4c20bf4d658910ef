SELECT id AS idcity, TRY_CAST(temp_max::BIGINT - 273 AS INTEGER) AS maxtemp,
    TRY_CAST(min(lat)::BIGINT - 273 AS INTEGER) AS mintemp, avg(temp)::FLOAT AS avghumed,
    avg(pressure)::FLOAT AS avgpres, make_timestamp((datetime::BIGINT - k) * 1000000) AS start_window
FROM topic_readings, range(2) AS steps(k)
GROUP BY id, lon, temp_max, start_window
