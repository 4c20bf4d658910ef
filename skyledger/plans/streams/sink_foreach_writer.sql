SELECT * FROM measure_log
