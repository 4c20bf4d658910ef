WITH current_versions AS (
    SELECT *
    FROM (
        SELECT id, datetime, temp, pressure, humidity, arrived_at, false AS from_stream, reading_id AS source_id
        FROM readings
        UNION ALL
        SELECT id, datetime, temp, pressure, humidity, arrived_at, true, msg_id FROM topic_readings
    )
    WHERE id <> 0 AND datetime <> 0
    QUALIFY row_number() OVER (PARTITION BY id, datetime ORDER BY arrived_at DESC, from_stream DESC, source_id DESC) = 1
)
SELECT id, make_timestamp(floor(datetime / 1800)::BIGINT * 1800000000) AS window_start, count(*) AS n_readings,
    count(*) FILTER (from_stream) AS n_from_stream, min(temp) AS min_temp, max(temp) AS max_temp,
    avg(pressure) FILTER (pressure BETWEEN 500 AND 1100) AS avg_pressure,
    avg(humidity) FILTER (humidity BETWEEN 1 AND 100) AS avg_humidity
FROM current_versions
WHERE temp BETWEEN 180 AND 340
GROUP BY ALL
