-- One row per JSON message and field, with its outcome and its truncated number.
-- DuckDB's parser lets NaN, Infinity and trailing commas through, so those are looked for outside strings.
WITH judged AS (
    SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' AND NOT regexp_matches(
        regexp_replace(value, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]') ELSE false END AS is_readable
    FROM json_messages
), members AS (
    SELECT msg_id, name, arg_max({'text': text}, position).text AS text
    FROM (
        SELECT msg_id, unnest(json_keys(value)) AS name, unnest(json_extract_string(value, '$.*')) AS text,
            generate_subscripts(json_keys(value), 1) AS position
        FROM (SELECT msg_id, CASE WHEN is_readable THEN value END AS value FROM judged)
    )
    GROUP BY ALL
), fields AS (
    SELECT judged.*, field, field_no, name IS NOT NULL AS is_present, text,
        CASE WHEN regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trunc(TRY_CAST(text AS DOUBLE)) AS INTEGER) END AS number
    FROM judged
    CROSS JOIN unnest(['lon', 'lat', 'temp', 'pressure', 'humidity', 'temp_min', 'temp_max', 'id', 'datetime'])
        WITH ORDINALITY AS wanted(field, field_no)
    LEFT JOIN members ON members.msg_id = judged.msg_id AND name = field
)
SELECT msg_id, partition_no, msg_offset, arrived_at, key, value, field, field_no, number,
    CASE WHEN NOT is_readable THEN 'unreadable' WHEN NOT is_present THEN 'missing' WHEN text IS NULL THEN 'null'
        WHEN number IS NULL THEN 'bad' ELSE 'ok' END AS outcome
FROM fields
