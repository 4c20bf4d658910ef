-- One row per JSON message, with the nine fields as columns.
SELECT * EXCLUDE (v), v[1] AS lon, v[2] AS lat, v[3] AS temp, v[4] AS pressure, v[5] AS humidity,
    v[6] AS temp_min, v[7] AS temp_max, v[8] AS id, v[9] AS datetime
FROM (
    SELECT msg_id, partition_no, msg_offset, arrived_at, key, value, list(number ORDER BY field_no) AS v,
        bool_and(outcome <> 'unreadable') AS is_readable,
        coalesce(string_agg(field, ',' ORDER BY field_no) FILTER (outcome = 'bad'), '') AS bad_fields
    FROM parsed_json_fields
    GROUP BY ALL
)
