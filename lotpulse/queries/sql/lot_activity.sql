SELECT
    parking_lot,
    count(*) AS total_events,
    count(DISTINCT sensor_type) AS active_types,
    count(DISTINCT sensor_id) AS active_sensors,
    max(received_at) AS last_update
FROM ${rows}
GROUP BY ALL
