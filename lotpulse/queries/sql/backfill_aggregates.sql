WITH computed AS (
    SELECT
        sensor_type,
        time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        avg(value) AS avg_value,
        min(value) AS min_value,
        max(value) AS max_value
    FROM ${readings}
    WHERE sensor_type IS NOT NULL AND event_time IS NOT NULL AND isfinite(value)
    GROUP BY ALL
)
SELECT
    computed.*,
    if(history.sensor_type IS NULL, 'inserted', 'replaced') AS action,
    history.avg_value AS previous_avg
FROM computed
LEFT JOIN sensor_aggregates history USING (sensor_type, window_start, window_end)
UNION ALL
SELECT *, 'kept', avg_value
FROM sensor_aggregates
ANTI JOIN computed USING (sensor_type, window_start, window_end)
