SELECT msg_id, coalesce(COLUMNS('^(lon|lat|temp|pressure|humidity|temp_min|temp_max|id|datetime)$'), 0) AS '\1',
    NOT is_readable OR bad_fields <> '' AS is_corrupt
FROM parsed_json
