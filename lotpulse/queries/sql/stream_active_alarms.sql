WITH raised AS (
    SELECT
        parking_lot,
        if(direction = 'low', value <= critical, value >= critical) AS is_critical,
        reading_id NOT IN (SELECT alarm_id FROM alarm_acks) AS is_active
    FROM (
        SELECT reading_id, parking_lot, sensor_type, value FROM ${readings}
        UNION ALL
        SELECT reading_id, 'A', sensor_type, value FROM manual_overrides
    )
    JOIN alarm_rules USING (sensor_type)
    WHERE isfinite(value)
        AND (is_critical OR if(direction = 'low', value <= warning, value >= warning))
)
SELECT
    parking_lot,
    count(*) AS raised_count,
    count(*) FILTER (is_active AND is_critical) AS critical_count,
    count(*) FILTER (is_active AND NOT is_critical) AS warning_count,
    count(*) FILTER (is_active) AS active_count
FROM raised
GROUP BY ALL
