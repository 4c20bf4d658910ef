SELECT id, lon, lat, window_start, max_temp FROM archive_window_stats
