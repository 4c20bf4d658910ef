SELECT id, measured_at AS hour_start, temp::DOUBLE AS temp, false AS interpolated FROM temp_series WHERE t % 3600 = 0
UNION ALL
SELECT id, make_timestamp(instant * 1000000), temp + (next_temp - temp) * (instant - t) / (next_t - t), true
FROM (
    SELECT *, unnest(range((floor(t / 3600)::BIGINT + 1) * 3600, next_t, 3600)) AS instant
    FROM (
        SELECT id, t, temp, lead(t) OVER in_order AS next_t, lead(temp) OVER in_order AS next_temp
        FROM temp_series
        WINDOW in_order AS (PARTITION BY id ORDER BY t)
        QUALIFY next_t - t <= 14400
    )
)
