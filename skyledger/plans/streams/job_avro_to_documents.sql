SELECT max_temp AS maxtemp, lat, id AS idcity, lon AS log, min_temp AS mintemp, avg_humidity AS avghumed,
    avg_pressure AS avgpres, window_start AS start_window
FROM topic_window_stats
