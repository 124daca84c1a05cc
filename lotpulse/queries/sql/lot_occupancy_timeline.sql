WITH ticks AS (
    SELECT
        *,
        time_bucket(INTERVAL 5 MINUTES, event_time) + to_minutes(unnest([0, 5, 10, 15]))
            AS tick_time
    FROM ${rows}
    WHERE sensor_type = 'occupancy' AND sensor_id IS NOT NULL AND parking_lot IS NOT NULL
        AND value BETWEEN 0 AND 1
),
contributions AS (
    SELECT *
    FROM ticks
    WHERE event_time <= tick_time AND event_time > tick_time - INTERVAL 15 MINUTES
    QUALIFY 1 = row_number() OVER (
        PARTITION BY parking_lot, sensor_id, tick_time ORDER BY event_time DESC, reading_id DESC
    )
)
SELECT
    parking_lot, tick_time, count(*) AS sensor_count, avg(value) AS avg_occupancy,
    max(value) AS max_occupancy
FROM contributions
GROUP BY ALL
