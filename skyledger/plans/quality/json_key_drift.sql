WITH known AS (SELECT DISTINCT field FROM parsed_json_fields)
SELECT json_key, count(DISTINCT msg_id) AS n_messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
    field AS same_as
FROM (SELECT msg_id, arrived_at, unnest(json_keys(CASE WHEN is_readable THEN value END)) AS json_key FROM parsed_json)
LEFT JOIN known ON field = translate(json_key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE json_key IS DISTINCT FROM field
GROUP BY ALL
