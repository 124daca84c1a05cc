SELECT
    reading_id, sensor_id, sensor_type, event_time, value,
    lag(value) OVER in_order AS previous_value,
    (epoch_us(event_time) - epoch_us(lag(event_time) OVER in_order)) / 1e6 AS elapsed_seconds
FROM ${series}
JOIN sensor_catalog USING (sensor_type)
WINDOW in_order AS (PARTITION BY sensor_id, sensor_type ORDER BY n)
QUALIFY abs(value - previous_value) > (range_max - range_min) * 0.1::DOUBLE
