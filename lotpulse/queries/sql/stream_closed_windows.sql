WITH counted AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start
    FROM ${rows}
    WHERE parking_lot IS NOT NULL AND sensor_type IS NOT NULL AND isfinite(value)
        AND event_time <= received_at AND received_at < window_start + INTERVAL 2 MINUTES
)
SELECT
    parking_lot,
    sensor_type,
    window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) AS reading_count,
    avg(value) AS avg_value,
    min(value) AS min_value,
    max(value) AS max_value
FROM counted
WHERE window_start + INTERVAL 2 MINUTES <= (SELECT max(event_time) FROM counted)
GROUP BY ALL
