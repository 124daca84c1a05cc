SELECT
    reading_id, sensor_id, sensor_type, value, event_time, parking_lot, floor, section,
    metadata['unit'] AS unit, metadata['description'] AS description, origin
FROM ${rows}
UNION ALL
SELECT reading_id, NULL, sensor_type, value, event_time, 'A', '1', 'B', unit, description, 'manual'
FROM manual_overrides
JOIN sensor_catalog USING (sensor_type)
WHERE isfinite(value)
