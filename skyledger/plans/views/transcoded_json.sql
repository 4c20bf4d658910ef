-- Each JSON message with its Avro payload in hexadecimal.
SELECT msg_id, partition_no, msg_offset, key, string_agg(
    array_to_string([printf('%02X', ((z >> (7 * i)) & 127) + CASE WHEN (z >> (7 * i + 7)) > 0 THEN 128 ELSE 0 END)
        FOR i IN range(5) IF i = 0 OR (z >> (7 * i)) > 0], ''), '' ORDER BY field_no) AS value_hex
FROM (
    SELECT *, coalesce(CASE WHEN number >= 0 THEN 2 * number::BIGINT ELSE -2 * number::BIGINT - 1 END, 0) AS z
    FROM parsed_json_fields
)
GROUP BY ALL
