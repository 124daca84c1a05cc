SELECT
    sensor_type,
    (row_number() OVER (PARTITION BY sensor_type ORDER BY received_at, reading_id))::INT
        AS point_number,
    reading_id, received_at, value
FROM (
    SELECT *
    FROM ${valid_messages}
    SEMI JOIN sensor_catalog USING (sensor_type)
    QUALIFY 20 >= row_number() OVER (
        PARTITION BY sensor_type ORDER BY received_at DESC, reading_id DESC
    )
)
