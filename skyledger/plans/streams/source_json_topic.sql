SELECT msg_id, key, value FROM json_messages
