SELECT
    reading_id,
    sensor_type,
    value AS raw_value,
    if(was_clamped, least(greatest(value, range_min), range_max), value) AS value,
    was_clamped
FROM (
    SELECT
        *,
        coalesce(NOT isnan(value) AND value NOT BETWEEN range_min AND range_max, false)
            AS was_clamped
    FROM sensor_readings
    LEFT JOIN sensor_catalog USING (sensor_type)
)
