SELECT id, msg_id, make_timestamp(datetime::BIGINT * 1000000) AS measured_at, lon, lat, temp - 273 AS celsius,
    pressure, humidity, (SELECT epoch(max(arrived_at)) FROM avro_messages) - datetime > 21600 AS is_silent
FROM topic_readings
WHERE id <> 0 AND temp BETWEEN 180 AND 340 AND datetime <= epoch(arrived_at) + 60
QUALIFY row_number() OVER (PARTITION BY id ORDER BY datetime DESC, arrived_at DESC, msg_id DESC) = 1
