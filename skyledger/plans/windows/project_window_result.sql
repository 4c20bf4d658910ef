SELECT id, max_temp, lon, lat, min_temp, avg_pressure, avg_humidity, window_start FROM archive_window_stats
