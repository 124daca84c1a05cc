WITH computed AS (
    SELECT
        sensor_type,
        time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        avg(value) AS avg_value,
        min(value) AS min_value,
        max(value) AS max_value
    FROM ${valid_messages}
    GROUP BY ALL
)
SELECT * FROM computed
UNION ALL
SELECT * FROM sensor_aggregates ANTI JOIN computed USING (sensor_type, window_start, window_end)
