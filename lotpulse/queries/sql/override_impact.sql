SELECT
    sensor_type,
    time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
    count(*) FILTER (NOT is_override) AS reading_count,
    count(*) FILTER (is_override) AS override_count,
    avg(value) FILTER (NOT is_override) AS avg_before,
    avg(value) AS avg_after,
    min(value) AS min_after,
    max(value) AS max_after,
    count(*) FILTER (at_critical) AS added_critical,
    count(*) FILTER (at_warning AND NOT at_critical) AS added_warning
FROM (
    SELECT sensor_type, event_time, value, false AS is_override FROM sensor_readings
    UNION ALL BY NAME
    SELECT
        sensor_type, event_time, value, true AS is_override,
        if(direction = 'low', value <= critical, value >= critical) AS at_critical,
        if(direction = 'low', value <= warning, value >= warning) AS at_warning
    FROM manual_overrides
    JOIN sensor_catalog USING (sensor_type)
    LEFT JOIN alarm_rules USING (sensor_type)
)
WHERE isfinite(value)
GROUP BY ALL
HAVING override_count > 0
