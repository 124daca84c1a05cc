SELECT
    sensor_id,
    sensor_type,
    time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
    count(*) AS reading_count,
    count(*) FILTER (isfinite(value)) AS value_count,
    avg(value) FILTER (isfinite(value)) AS avg_value,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value
FROM ${readings}
WHERE received_at < '2025-03-11 10:00:00Z'
GROUP BY ALL
