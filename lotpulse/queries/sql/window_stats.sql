SELECT
    sensor_type,
    time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    avg(value) FILTER (isfinite(value)) AS avg_value,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value
FROM sensor_readings
WHERE sensor_type IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
