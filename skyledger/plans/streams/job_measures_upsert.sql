SELECT id AS idcity, lon, lat, window_start AS start_window, TRY_CAST(max_temp::BIGINT - 273 AS INTEGER) AS maxtemp,
    TRY_CAST(min_temp::BIGINT - 273 AS INTEGER) AS mintemp, avg_humidity::FLOAT AS avghumed,
    avg_pressure::FLOAT AS avgpres, n_readings
FROM topic_window_stats
