SELECT msg_id, key, lon, lat, temp, pressure, humidity, temp_min, temp_max, id, datetime,
    NOT is_readable OR bad_fields <> '' AS is_corrupt
FROM parsed_json
