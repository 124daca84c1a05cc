SELECT count(*) AS total_events FROM sensor_readings
