SELECT count(DISTINCT sensor_type) AS active_sensors FROM sensor_readings
