SELECT
    sensor_type,
    time_bucket(INTERVAL 1 HOUR, window_start) AS hour_start,
    count(*) AS window_count,
    avg(avg_value) FILTER (isfinite(avg_value)) AS avg_value,
    min(min_value) FILTER (isfinite(min_value)) AS min_value,
    max(max_value) FILTER (isfinite(max_value)) AS max_value
FROM sensor_aggregates
GROUP BY ALL
