SELECT *, (row_number() OVER (ORDER BY window_start, window_end))::INT AS point_number
FROM sensor_aggregates
WHERE sensor_type = 'co2_level'
    AND window_start >= '2025-03-09 18:00:00Z' AND window_start < '2025-03-10 06:00:00Z'
