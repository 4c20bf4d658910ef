SELECT * FROM archive_window_stats
