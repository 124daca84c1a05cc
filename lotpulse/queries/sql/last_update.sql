SELECT max(received_at) AS last_update FROM sensor_readings
