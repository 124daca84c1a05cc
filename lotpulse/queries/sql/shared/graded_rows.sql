-- Every stored row with its rule's direction, and the severity and message of its alarm, if any.
SELECT
    r.*,
    direction,
    CASE
        WHEN NOT isfinite(value) THEN NULL
        WHEN if(direction = 'low', value <= critical, value >= critical) THEN 'critical'
        WHEN if(direction = 'low', value <= warning, value >= warning) THEN 'warning'
    END AS severity,
    if(severity = 'critical', critical_message, warning_message) AS message
FROM ${rows} r
LEFT JOIN alarm_rules USING (sensor_type)
