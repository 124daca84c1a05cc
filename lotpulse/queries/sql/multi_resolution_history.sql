SELECT
    resolution,
    parking_lot,
    sensor_type,
    date_trunc(resolution, event_time) AS period_start,
    count(*) AS reading_count,
    avg(value) AS avg_value,
    min(value) AS min_value,
    max(value) AS max_value
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS resolution FROM ${readings})
WHERE parking_lot IS NOT NULL AND sensor_type IS NOT NULL AND event_time IS NOT NULL
    AND isfinite(value)
GROUP BY ALL
