WITH fields AS MATERIALIZED (SELECT * FROM parsed_json_fields WHERE outcome <> 'unreadable'), members AS (
    SELECT msg_id, unnest(json_keys(value)) AS name, unnest(json_extract(value, '$.*')) AS member,
        generate_subscripts(json_keys(value), 1) AS position
    FROM fields
    WHERE field_no = 1
), wrapped AS (
    SELECT msg_id, unnest(json_keys(main)) AS name, unnest(json_extract(main, '$.*')) AS member,
        generate_subscripts(json_keys(main), 1) AS position
    FROM (SELECT msg_id, arg_max({'v': member}, position).v AS main FROM members WHERE name = 'main' GROUP BY ALL)
    WHERE json_type(main) = 'OBJECT'
), offers AS (
    SELECT msg_id, field, step, arg_max({'v': text}, position).v AS text, any_value(divisor) AS divisor
    FROM (
        SELECT msg_id, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS field, 2 AS step,
            member ->> '$' AS text, position, 1 AS divisor
        FROM members WHERE name <> field
        UNION ALL SELECT msg_id, name, 3, member ->> '$', position, 1 FROM wrapped
        UNION ALL SELECT msg_id, name, 4, member ->> '$', position, 1000 FROM members WHERE name = 'datetime'
        UNION ALL SELECT msg_id, 'id', 4, key, 1, 1 FROM json_messages
    )
    GROUP BY ALL
), found AS (
    SELECT msg_id, field, arg_min(TRY_CAST(trunc(TRY_CAST(text AS DOUBLE) / divisor) AS INTEGER), step) AS other
    FROM offers
    WHERE regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    GROUP BY ALL
)
SELECT msg_id, v[1] AS lon, v[2] AS lat, v[3] AS temp, v[4] AS pressure, v[5] AS humidity, v[6] AS temp_min,
    v[7] AS temp_max, v[8] AS id, v[9] AS datetime, recovered
FROM (
    SELECT msg_id, list(coalesce(number, other) ORDER BY field_no) AS v,
        string_agg(field, ',' ORDER BY field_no) FILTER (number IS NULL AND other IS NOT NULL) AS recovered
    FROM fields LEFT JOIN found USING (msg_id, field)
    GROUP BY ALL
)
WHERE recovered IS NOT NULL AND v[8] IS NOT NULL AND v[9] IS NOT NULL
