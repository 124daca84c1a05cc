SELECT reading_id, sensor_id, sensor_type, value, event_time, received_at
FROM sensor_readings
SEMI JOIN sensor_catalog USING (sensor_type)
