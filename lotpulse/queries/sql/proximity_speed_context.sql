WITH used AS (SELECT * FROM ${readings} WHERE event_time IS NOT NULL AND isfinite(value))
SELECT
    a.reading_id, a.event_time, a.parking_lot, a.floor, a.section,
    a.value AS distance,
    s.reading_id AS speed_reading_id,
    s.value AS speed,
    (epoch_us(a.event_time) - epoch_us(s.event_time)) / 1e6 AS speed_age_seconds
FROM (SELECT * FROM used WHERE sensor_type = 'distance' AND value < 50) a
LEFT JOIN (SELECT * FROM used WHERE sensor_type = 'avg_speed') s
    ON s.parking_lot = a.parking_lot AND s.floor = a.floor AND s.section = a.section
    AND s.event_time BETWEEN a.event_time - INTERVAL 10 MINUTES AND a.event_time
QUALIFY 1 = row_number() OVER (
    PARTITION BY a.reading_id ORDER BY s.event_time DESC, s.reading_id DESC
)
