SELECT *, CASE WHEN idcity = 0 THEN 'failed' ELSE 'stored' END AS outcome FROM measure_log
