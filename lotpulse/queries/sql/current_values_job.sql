SELECT
    sensor_type, coalesce(value, default_value) AS value, sensor_catalog.unit, reading_id,
    received_at AS updated_at
FROM sensor_catalog
LEFT JOIN ${valid_messages} USING (sensor_type)
QUALIFY 1 = row_number() OVER (PARTITION BY sensor_type ORDER BY received_at DESC, reading_id DESC)
