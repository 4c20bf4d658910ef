SELECT id, datetime, pressure, max(datetime) OVER earlier AS base_datetime,
    pressure - arg_max(pressure, datetime) OVER earlier AS change_hpa
FROM (
    SELECT * FROM deliveries
    WHERE id IS NOT NULL AND datetime IS NOT NULL AND pressure BETWEEN 500 AND 1100
    QUALIFY row_number() OVER (PARTITION BY id, datetime ORDER BY reading_id DESC) = 1
)
WINDOW earlier AS (PARTITION BY id ORDER BY datetime::BIGINT RANGE BETWEEN 21600 PRECEDING AND 10800 PRECEDING)
