SELECT reading_id, datetime, make_timestamp((datetime::BIGINT - k) * 1000000) AS window_start,
    window_start + INTERVAL 2 SECOND AS window_end
FROM filled_readings, range(2) AS steps(k)
