SELECT id, make_timestamp(min(t) * 1000000) AS session_start, make_timestamp(max(t) * 1000000) AS session_end,
    count(*) AS n_readings
FROM (
    SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY t) AS session
    FROM (
        SELECT id, datetime::BIGINT AS t,
            CASE WHEN t - lag(t) OVER (PARTITION BY id ORDER BY datetime) <= 14400 THEN 0 ELSE 1 END AS starts
        FROM topic_readings
        WHERE id <> 0 AND datetime <> 0
    )
)
GROUP BY id, session
