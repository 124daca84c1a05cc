SELECT
    sensor_id, sensor_type,
    (row_number() OVER (PARTITION BY sensor_id, sensor_type ORDER BY n))::INT AS point_number,
    reading_id, event_time, value
FROM (
    SELECT *
    FROM ${series}
    SEMI JOIN sensor_catalog USING (sensor_type)
    WHERE event_time <= received_at + INTERVAL 1 MINUTE
    QUALIFY 20 >= row_number() OVER (PARTITION BY sensor_id, sensor_type ORDER BY n DESC)
)
