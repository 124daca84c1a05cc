SELECT reading_id, event_time, value, parking_lot, floor, section
FROM ${rows}
WHERE sensor_type = 'distance' AND isfinite(value) AND value < 50
