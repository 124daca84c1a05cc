WITH slots AS (
    SELECT *, unnest((SELECT list(sensor_type) FROM sensor_catalog)) AS sensor_type
    FROM (SELECT DISTINCT parking_lot, floor, section FROM ${rows})
    WHERE parking_lot || floor || section IS NOT NULL
),
candidates AS (
    SELECT * FROM ${rows} WHERE isfinite(value) AND event_time <= received_at + INTERVAL 1 MINUTE
)
SELECT
    parking_lot, floor, section, sensor_type, coalesce(value, default_value) AS value, event_time,
    reading_id, reading_id IS NULL AS is_default
FROM slots
JOIN sensor_catalog USING (sensor_type)
LEFT JOIN candidates USING (parking_lot, floor, section, sensor_type)
QUALIFY 1 = row_number() OVER (
    PARTITION BY parking_lot, floor, section, sensor_type ORDER BY event_time DESC, reading_id DESC
)
