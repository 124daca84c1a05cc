WITH used AS (
    SELECT
        sensor_type,
        time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
        max(event_time) OVER (
            ORDER BY received_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before,
        unnest([0, 1, 5, 15, 60]) AS delay_minutes
    FROM ${readings}
    WHERE sensor_type IS NOT NULL AND isfinite(value) AND event_time <= received_at
)
SELECT
    sensor_type,
    delay_minutes,
    count(*) AS reading_count,
    count(*) FILTER (is_late) AS late_count,
    count(DISTINCT window_start) FILTER (is_late) AS affected_windows
FROM (SELECT *, newest_before >= window_start + to_minutes(1 + delay_minutes) AS is_late FROM used)
GROUP BY ALL
