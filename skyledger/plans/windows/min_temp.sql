SELECT id, lon, lat, window_start, min_temp FROM archive_window_stats
