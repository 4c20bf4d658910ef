SELECT * FROM filled_readings
