SELECT
    arg_min(reading_id, n) AS first_reading_id,
    sensor_id,
    sensor_type,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS reading_count,
    value
FROM (
    SELECT *, n - row_number() OVER (PARTITION BY sensor_id, sensor_type, value ORDER BY n) AS run
    FROM ${series}
)
GROUP BY sensor_id, sensor_type, value, run
HAVING reading_count >= 10 AND ended_at >= started_at + INTERVAL 30 MINUTES
