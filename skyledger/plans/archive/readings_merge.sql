WITH target AS (
    SELECT id, datetime, struct_pack(lon, lat, temp, pressure, humidity, temp_min, temp_max, arrived_at) AS stored
    FROM readings
    WHERE id <> 0 AND datetime <> 0
    QUALIFY row_number() OVER (PARTITION BY id, datetime ORDER BY arrived_at DESC, reading_id DESC) = 1
), source AS (
    SELECT id::BIGINT AS id, datetime, struct_pack(lon, lat, temp, pressure, humidity, temp_min, temp_max, arrived_at) AS sent
    FROM topic_readings
    WHERE id <> 0 AND datetime <> 0
    QUALIFY row_number() OVER (PARTITION BY id, datetime ORDER BY arrived_at DESC, msg_id DESC) = 1
), merged AS (
    SELECT *, CASE WHEN stored IS NULL THEN 'inserted' WHEN sent.arrived_at >= stored.arrived_at THEN 'updated'
        ELSE 'kept' END AS action
    FROM target FULL JOIN source USING (id, datetime)
)
SELECT id, datetime, unnest(CASE WHEN action = 'kept' THEN stored ELSE sent END), action FROM merged
