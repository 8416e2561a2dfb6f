SELECT * FROM rain_readings
