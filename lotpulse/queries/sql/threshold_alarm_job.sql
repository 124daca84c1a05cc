SELECT
    reading_id AS alarm_id, event_time, received_at AS raised_at, sensor_type, value,
    CASE
        WHEN if(direction = 'low', value <= critical, value >= critical) THEN 'critical'
        WHEN if(direction = 'low', value <= warning, value >= warning) THEN 'warning'
    END AS severity,
    if(severity = 'critical', critical_message, warning_message) AS message,
    parking_lot, floor, section, false AS acknowledged
FROM ${valid_messages}
JOIN alarm_rules USING (sensor_type)
WHERE severity IS NOT NULL
