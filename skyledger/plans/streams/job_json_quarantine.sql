SELECT msg_id, CASE WHEN NOT is_readable THEN 'unreadable' WHEN bad_fields <> '' THEN 'bad_field'
    WHEN id IS NULL OR id = 0 THEN 'no_id' WHEN datetime IS NULL OR datetime = 0 THEN 'no_time'
    ELSE 'accepted' END AS verdict, bad_fields, id, datetime
FROM parsed_json
