SELECT msg_id, field, number FROM parsed_json_fields WHERE outcome = 'ok'
