WITH unregistered AS (
    SELECT
        r.*,
        (
            SELECT min(c.sensor_type)
            FROM sensor_catalog c
            WHERE lower(trim(c.sensor_type, E' \t\r\n')) = lower(trim(r.sensor_type, E' \t\r\n'))
        ) AS likely_type
    FROM ${readings} r
    WHERE r.sensor_type NOT IN (SELECT sensor_type FROM sensor_catalog)
)
SELECT
    u.sensor_type AS sent_type,
    likely_type,
    count(*) AS reading_count,
    count(DISTINCT sensor_id) AS sensor_count,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    count(*) FILTER (
        isfinite(value) AND if(
            direction = 'low',
            value <= greatest(warning, critical),
            value >= least(warning, critical)
        )
    ) AS missed_alarms
FROM unregistered u
LEFT JOIN alarm_rules rules ON rules.sensor_type = likely_type
GROUP BY u.sensor_type, likely_type
