WITH points AS (
    SELECT sensor_id, sensor_type, epoch_us(event_time) AS t, arg_max(value, n) AS v
    FROM ${series}
    GROUP BY ALL
),
ticks AS (
    SELECT
        *,
        lead(t) OVER in_time AS next_t,
        lead(v) OVER in_time AS next_v,
        (t // 300000000 + unnest([-1, 0, 1, 2, 3])) * 300000000 AS tick
    FROM points
    WINDOW in_time AS (PARTITION BY sensor_id, sensor_type ORDER BY t)
)
SELECT
    sensor_id,
    sensor_type,
    make_timestamptz(tick) AS tick_time,
    if(tick = t, v, v + (next_v - v) * (tick - t) / (next_t - t)) AS value,
    tick <> t AS interpolated
FROM ticks
WHERE tick = t OR (tick > t AND tick < next_t AND next_t - t <= 900000000)
