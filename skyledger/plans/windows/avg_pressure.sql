SELECT id, lon, lat, window_start, avg_pressure FROM archive_window_stats
