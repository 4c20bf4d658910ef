SELECT msg_id, key, hex(value) AS value_hex FROM avro_messages
