SELECT row_id, idcity, start_window, year(utc)::INTEGER AS year, month(utc)::INTEGER AS month, day(utc)::INTEGER AS day
FROM (SELECT *, make_timestamp(epoch_us(start_window)) AS utc FROM measure_log)
