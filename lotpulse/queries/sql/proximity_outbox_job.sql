SELECT
    reading_id,
    event_time,
    'CRITICAL ALERT: Distance to next car is ' || ${number_text} || 'cm at ' || ${location_label}
        AS body
FROM ${valid_messages}
WHERE sensor_type = 'distance' AND value < 50
