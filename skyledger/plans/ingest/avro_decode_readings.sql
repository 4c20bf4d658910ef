SELECT msg_id, lon, lat, temp, pressure, humidity, temp_min, temp_max, id, datetime, is_valid FROM decoded_avro
