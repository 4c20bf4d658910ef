-- One usable reading per station and second.
SELECT *, datetime::BIGINT AS t
FROM usable_readings
QUALIFY row_number() OVER (PARTITION BY id, datetime ORDER BY reading_id DESC) = 1
