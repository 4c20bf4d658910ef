SELECT id AS idcity, TRY_CAST(max(temp)::BIGINT - 273 AS INTEGER) AS maxtemp,
    TRY_CAST(min(temp)::BIGINT - 273 AS INTEGER) AS mintemp,
    avg(humidity)::FLOAT AS avghumed, avg(pressure)::FLOAT AS avgpres,
    make_timestamp((floor(datetime / 60)::BIGINT - k) * 60000000) AS start_window
FROM topic_readings, range(30) AS steps(k)
GROUP BY id, lon, lat, start_window
