SELECT make_timestamp(epoch_us(arrived_at))::DATE AS day, field, count(*) FILTER (outcome = 'ok') AS n_ok,
    count(*) FILTER (outcome = 'missing') AS n_missing, count(*) FILTER (outcome = 'null') AS n_null,
    count(*) FILTER (outcome = 'bad') AS n_bad, count(*) FILTER (outcome = 'unreadable') AS n_unreadable,
    min(number) AS min_value, max(number) AS max_value
FROM parsed_json_fields
GROUP BY ALL
