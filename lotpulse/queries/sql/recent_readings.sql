SELECT
    (row_number() OVER (ORDER BY received_at DESC, reading_id DESC))::INT AS position,
    reading_id, sensor_id, value, event_time, received_at,
    ${number_text} || ' ' || metadata['unit'] AS value_label,
    ${location_label} AS location_label
FROM ${rows}
WHERE sensor_type = 'distance'
QUALIFY position <= 50
