SELECT
    parking_lot,
    count(*) AS reading_count,
    sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (sensor_id IS NULL) AS no_sensor_id,
    count(*) FILTER (unit IS NULL) AS unknown_type,
    count(*) FILTER (value IS NULL OR NOT isfinite(value)) AS bad_value,
    count(*) FILTER (isfinite(value) AND (value < range_min OR value > range_max)) AS out_of_range,
    count(*) FILTER (unit IS NOT NULL AND metadata['unit'] IS DISTINCT FROM unit) AS wrong_unit,
    count(*) FILTER (event_time IS NULL) AS no_event_time,
    count(*) FILTER (
        event_time NOT BETWEEN received_at - INTERVAL 24 HOURS AND received_at + INTERVAL 1 MINUTE
    ) AS bad_clock,
    count(*) FILTER (parking_lot || floor || section IS NULL) AS bad_location
FROM ${readings}
JOIN (SELECT reading_id, count(*) AS copies FROM sensor_readings GROUP BY ALL) USING (reading_id)
LEFT JOIN sensor_catalog USING (sensor_type)
GROUP BY ALL
