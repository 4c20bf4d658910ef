SELECT hex(value) AS value_hex FROM avro_messages
