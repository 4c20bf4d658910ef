SELECT row_id, idcity AS id, start_window AS window_start, mintemp::BIGINT + 273 AS lat,
    maxtemp::BIGINT + 273 AS temp_max, avghumed AS avg_temp, avgpres AS avg_pressure,
    CASE WHEN stations.lat BETWEEN -90 AND 90 THEN mintemp::BIGINT + 273 = trunc(stations.lat) END AS lat_matches
FROM measure_log
LEFT JOIN stations ON station_id = idcity
