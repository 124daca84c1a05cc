WITH in_force AS (
    SELECT
        r.*,
        c.change_id,
        if(direction = 'low', -1, 1) AS side,
        coalesce(c.warning, rules.warning) AS warning,
        coalesce(c.critical, rules.critical) AS critical
    FROM ${readings} r
    JOIN alarm_rules rules USING (sensor_type)
    LEFT JOIN rule_changes c
        ON c.parking_lot = r.parking_lot AND c.sensor_type = r.sensor_type
        AND c.changed_at <= r.event_time
    WHERE event_time IS NOT NULL AND isfinite(value)
    QUALIFY 1 = row_number() OVER (PARTITION BY reading_id ORDER BY changed_at DESC, change_id DESC)
)
SELECT
    reading_id AS alarm_id, parking_lot, sensor_type, event_time, value,
    CASE
        WHEN side * value >= side * critical THEN 'critical'
        WHEN side * value >= side * warning THEN 'warning'
    END AS severity,
    if(severity = 'critical', critical, warning) AS threshold,
    change_id
FROM in_force
WHERE severity IS NOT NULL
