SELECT
    reading_id,
    coalesce(unit, '') AS unit,
    ${number_text} || ' ' || coalesce(unit, '') AS value_label,
    ${location_label} AS location_label,
    strftime(event_time, '%Y-%m-%d %H:%M:%S') AS date_time_label,
    strftime(event_time, '%H:%M:%S') AS time_label
FROM ${rows}
LEFT JOIN sensor_catalog USING (sensor_type)
