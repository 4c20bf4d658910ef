SELECT id AS idcity, window_start AS start_window, avg_humidity::FLOAT AS avghumed, avg_pressure::FLOAT AS avgpres
FROM archive_window_stats
