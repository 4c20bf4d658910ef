SELECT id AS idcity, TRY_CAST(max_temp::BIGINT - 273 AS INTEGER) AS maxtemp,
    TRY_CAST(min_temp::BIGINT - 273 AS INTEGER) AS mintemp,
    avg_humidity::FLOAT AS avghumed, avg_pressure::FLOAT AS avgpres, window_start AS start_window
FROM topic_window_stats
