SELECT * FROM topic_window_stats
