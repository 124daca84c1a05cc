WITH holds AS (
    SELECT
        *,
        least(
            lead(event_time) OVER (PARTITION BY sensor_id, sensor_type ORDER BY n),
            event_time + INTERVAL 15 MINUTES
        ) AS held_until,
        time_bucket(INTERVAL 1 HOUR, event_time) + to_hours(unnest([0, 1])) AS hour_start
    FROM ${series}
),
pieces AS (
    SELECT
        *,
        epoch_us(least(held_until, hour_start + INTERVAL 1 HOUR))
            - epoch_us(greatest(event_time, hour_start)) AS held
    FROM holds
)
SELECT
    sensor_id, sensor_type, hour_start,
    sum(held) / 1e6 AS covered_seconds,
    sum(held * value) / sum(held) AS weighted_avg,
    sum(if(severity IS NULL, 0, held)) / 1e6 AS alarm_seconds
FROM pieces
WHERE held > 0
GROUP BY ALL
