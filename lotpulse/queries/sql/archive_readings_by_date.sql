SELECT
    event_time::DATE AS event_date,
    sensor_type,
    count(*) AS reading_count,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM ${readings}
GROUP BY ALL
