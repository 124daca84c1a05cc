-- The distinct points of all series, numbered in event order.
SELECT
    *,
    row_number() OVER (PARTITION BY sensor_id, sensor_type ORDER BY event_time, reading_id) AS n
FROM (SELECT DISTINCT ON (reading_id) * FROM ${graded_rows})
WHERE sensor_id IS NOT NULL AND sensor_type IS NOT NULL AND event_time IS NOT NULL
    AND isfinite(value)
