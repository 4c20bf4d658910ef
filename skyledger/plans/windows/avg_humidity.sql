SELECT id, lon, lat, window_start, avg_humidity FROM archive_window_stats
