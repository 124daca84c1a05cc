SELECT
    reading_id, sensor_id, sensor_type, value, event_time, received_at, parking_lot, floor,
    section, unit, description
FROM ${valid_messages}
