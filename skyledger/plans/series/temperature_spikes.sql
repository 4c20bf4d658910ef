SELECT id, datetime, reading_id, temp, lag(temp) OVER in_order AS prev_temp, lead(temp) OVER in_order AS next_temp
FROM temp_series
WINDOW in_order AS (PARTITION BY id ORDER BY t)
QUALIFY t - lag(t) OVER in_order <= 14400 AND lead(t) OVER in_order - t <= 14400
    AND (temp - greatest(prev_temp, next_temp) >= 10 OR least(prev_temp, next_temp) - temp >= 10)
