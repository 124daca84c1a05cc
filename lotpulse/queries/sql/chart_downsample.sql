SELECT
    reading_id, sensor_id, sensor_type, hour_start, event_time, value,
    1 = row_number() OVER (in_hour ORDER BY n) AS is_first,
    1 = row_number() OVER (in_hour ORDER BY n DESC) AS is_last,
    1 = row_number() OVER (in_hour ORDER BY value, n) AS is_min,
    1 = row_number() OVER (in_hour ORDER BY value DESC, n) AS is_max
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start FROM ${series})
WINDOW in_hour AS (PARTITION BY sensor_id, sensor_type, hour_start)
QUALIFY is_first OR is_last OR is_min OR is_max
