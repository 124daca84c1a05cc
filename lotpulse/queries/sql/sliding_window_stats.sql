SELECT
    sensor_type,
    time_bucket(INTERVAL 15 SECONDS, event_time) - to_seconds(earlier) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) AS reading_count,
    avg(value) AS avg_value,
    min(value) AS min_value,
    max(value) AS max_value
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM sensor_readings)
WHERE sensor_type IS NOT NULL AND event_time IS NOT NULL AND isfinite(value)
GROUP BY ALL
