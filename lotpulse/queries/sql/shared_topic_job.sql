WITH published AS (
    SELECT sensor_type, event_time, least(greatest(value, range_min), range_max) AS value
    FROM sensor_samples JOIN sensor_catalog USING (sensor_type)
    WHERE NOT isnan(value)
    UNION ALL
    SELECT sensor_type, event_time, value
    FROM manual_overrides JOIN sensor_catalog USING (sensor_type)
    WHERE isfinite(value)
),
graded AS (
    SELECT
        *,
        time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
        if(direction = 'low', value <= critical, value >= critical) AS is_critical,
        if(direction = 'low', value <= warning, value >= warning) AS is_warning
    FROM published LEFT JOIN alarm_rules USING (sensor_type)
)
SELECT
    sensor_type,
    window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) AS reading_count,
    avg(value) AS avg_value,
    min(value) AS min_value,
    max(value) AS max_value,
    count(*) FILTER (is_critical) AS critical_count,
    count(*) FILTER (is_warning AND NOT is_critical) AS warning_count
FROM graded
GROUP BY ALL
