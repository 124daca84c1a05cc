SELECT
    parking_lot, floor, section, slot_start,
    max(mean) FILTER (sensor_type = 'occupancy') AS occupancy,
    max(mean) FILTER (sensor_type = 'distance') AS distance,
    max(mean) FILTER (sensor_type = 'temperature') AS temperature,
    max(mean) FILTER (sensor_type = 'light') AS light,
    max(mean) FILTER (sensor_type = 'cars_per_sqm') AS cars_per_sqm,
    max(mean) FILTER (sensor_type = 'avg_speed') AS avg_speed,
    max(mean) FILTER (sensor_type = 'co2_level') AS co2_level,
    max(mean) FILTER (sensor_type = 'noise_level') AS noise_level,
    max(mean) FILTER (sensor_type = 'humidity') AS humidity,
    max(mean) FILTER (sensor_type = 'wait_time') AS wait_time,
    sum(reading_count)::BIGINT AS reading_count
FROM ${cells}
GROUP BY ALL
