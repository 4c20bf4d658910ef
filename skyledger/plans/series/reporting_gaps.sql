SELECT id, measured_at AS gap_start, lead(measured_at) OVER in_order AS gap_end,
    lead(datetime) OVER in_order - datetime::BIGINT AS gap_seconds
FROM (SELECT DISTINCT id, datetime, measured_at FROM deliveries WHERE id <> 0 AND datetime > 0 AND delay >= -60)
WINDOW in_order AS (PARTITION BY id ORDER BY datetime)
QUALIFY gap_seconds > 14400
