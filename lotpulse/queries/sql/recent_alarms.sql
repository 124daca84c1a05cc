WITH views AS (
    SELECT *, unnest(list_distinct([sensor_type, ''])) AS type_filter
    FROM (SELECT *, unnest([severity, '']) AS severity_filter FROM ${alarms})
)
SELECT
    severity_filter,
    type_filter,
    (row_number() OVER (
        PARTITION BY severity_filter, type_filter ORDER BY received_at DESC, alarm_id DESC
    ))::INT AS position,
    alarm_id,
    received_at,
    upper(severity) || ': ' || message AS title,
    ${number_text} || ' ' || coalesce(unit, '') AS value_label,
    ${location_label} AS location_label,
    acked_at IS NOT NULL AS acknowledged
FROM views
LEFT JOIN sensor_catalog USING (sensor_type)
QUALIFY position <= 10
