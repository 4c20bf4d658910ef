SELECT lon, lat, temp, pressure, humidity, temp_min, temp_max, id, datetime FROM topic_readings
