WITH arrivals AS (SELECT *, date_trunc('second', received_at) AS tick FROM ${valid_messages})
SELECT
    count(*) AS total_events,
    count(DISTINCT sensor_type) AS active_sensors,
    max(received_at) AS last_update,
    (count(*) FILTER (tick = (SELECT max(tick) FROM arrivals)))::DOUBLE AS events_per_second
FROM arrivals
