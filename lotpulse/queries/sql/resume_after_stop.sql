SELECT
    sensor_type,
    time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) AS reading_count,
    avg(value) AS avg_value,
    min(value) AS min_value,
    max(value) AS max_value,
    count(*) FILTER (received_at < '2025-03-12 00:00:30Z') AS count_at_stop
FROM ${valid_messages}
GROUP BY ALL
