SELECT reading_id, event_time, sensor_type, value, severity, message
FROM ${graded_rows}
WHERE severity IS NOT NULL AND direction = 'high'
