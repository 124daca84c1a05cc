SELECT
    message_id, sensor_id, sensor_type, value, event_time, parking_lot, floor, section, unit,
    description
FROM ${decoded}
