WITH hours AS (
    SELECT sensor_id, max(epoch_us(event_time) - epoch_us(received_at)) / 1e6 AS ahead
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY sensor_id, time_bucket(INTERVAL 1 HOUR, received_at)
)
SELECT
    sensor_id,
    count(*) AS hour_count,
    median(ahead) AS lead_seconds,
    abs(lead_seconds) > 5 AS needs_setting
FROM hours
GROUP BY sensor_id
