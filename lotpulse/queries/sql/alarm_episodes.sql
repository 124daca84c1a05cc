WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (severity IS NULL) OVER in_order AS episode,
        lead(event_time) OVER in_order AS next_time
    FROM ${series}
    WINDOW in_order AS (PARTITION BY sensor_id, sensor_type ORDER BY n)
)
SELECT
    arg_min(reading_id, n) AS episode_id,
    sensor_id,
    sensor_type,
    min(event_time) AS started_at,
    max(event_time) AS last_alarm_at,
    last(next_time ORDER BY n) AS cleared_at,
    count(*) AS alarm_count,
    count(*) FILTER (severity = 'critical') AS critical_count,
    if(direction = 'low', min(value), max(value)) AS worst_value
FROM numbered
WHERE severity IS NOT NULL
GROUP BY sensor_id, sensor_type, direction, episode
