SELECT idcity, start_window, maxtemp, row_id, mintemp, avghumed, avgpres, count(*) OVER same_key AS n_copies
FROM measure_log
WINDOW same_key AS (PARTITION BY idcity, start_window, maxtemp)
QUALIFY row_id = max(row_id) OVER same_key
