SELECT
    alarm_id, event_time, sensor_type, value, severity, message, parking_lot, floor, section,
    acked_at IS NOT NULL AS acknowledged
FROM ${alarms}
