SELECT reading_id, id::VARCHAR AS key, array_to_string([
    array_to_string([printf('%02X', ((z >> (7 * i)) & 127) + CASE WHEN (z >> (7 * i + 7)) > 0 THEN 128 ELSE 0 END)
        FOR i IN range(5) IF i = 0 OR (z >> (7 * i)) > 0], '')
    FOR z IN zigzags], '') AS value_hex
FROM (
    SELECT *, [coalesce(CASE WHEN n >= 0 THEN 2 * n ELSE -2 * n - 1 END, 0) FOR n IN
        [lon, lat, temp, pressure, humidity, temp_min, temp_max, TRY_CAST(id AS INTEGER), datetime]::BIGINT[]] AS zigzags
    FROM deliveries
)
