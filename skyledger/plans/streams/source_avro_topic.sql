SELECT msg_id, partition_no, msg_offset, hex(value) AS value_hex FROM avro_messages
