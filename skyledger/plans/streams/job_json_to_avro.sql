SELECT msg_id, key, value_hex FROM transcoded_json
