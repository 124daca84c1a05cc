SELECT
    CASE grouping(parking_lot, floor, section)
        WHEN 0 THEN 'section' WHEN 1 THEN 'floor' WHEN 3 THEN 'lot' ELSE 'fleet'
    END AS level,
    parking_lot, floor, section, sensor_type,
    count(*) AS reading_count,
    count(DISTINCT sensor_id) AS sensor_count,
    avg(value) AS avg_value,
    min(value) AS min_value,
    max(value) AS max_value
FROM ${in_range}
GROUP BY sensor_type, ROLLUP (parking_lot, floor, section)
