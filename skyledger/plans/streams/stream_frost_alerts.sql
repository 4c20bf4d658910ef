WITH counted AS (
    SELECT msg_id, id, datetime, arrived_at, temp - 273 AS celsius
    FROM topic_readings
    WHERE id <> 0 AND temp BETWEEN 180 AND 340 AND datetime <= epoch(arrived_at) + 60
    QUALIFY coalesce(datetime > max(datetime) OVER (
        PARTITION BY id ORDER BY arrived_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT msg_id, id, make_timestamp(datetime::BIGINT * 1000000) AS measured_at, celsius,
    CASE WHEN celsius < 0 THEN 'raised' ELSE 'cleared' END AS event
FROM counted
WHERE celsius < 0 OR celsius >= 2
QUALIFY (celsius < 0) <> lag(celsius < 0, 1, false) OVER (PARTITION BY id ORDER BY arrived_at, msg_id)
